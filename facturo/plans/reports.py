"""Jobs that report on the ledger: backlog, preview, pricing checks and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.functions.dates import billing_period as period_of
from facturo.functions.dates import due_date as due_of
from facturo.functions.dates import french_date_label as label_of
from facturo.operators import numbering, pricing, recipients, reports
from facturo.plans.context import BillingContext
from facturo.plans.sql_parts import (
    AMOUNTS,
    CLASSIFIED,
    DIRECTORY,
    PENDING,
    QTY_COLUMNS,
    QTY_OK,
    ROUTING,
    SERVICES,
    STRICT,
    TOP,
    date_label_sql,
    items_cte,
    money_sql,
    with_ctes,
)
from facturo.schema import VALUE_COLUMNS as LEDGER_VALUE_COLUMNS
from facturo.sources import archive


def backlog_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.backlog_counts(BillingContext(spark, folder).ledger)


def orders_per_recipient(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orders_per_recipient(BillingContext(spark, folder).ledger)


def top_recipients(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_recipients(BillingContext(spark, folder).ledger)


def backlog_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.backlog_report(BillingContext(spark, folder).ledger)


def run_preview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.run_preview(BillingContext(spark, folder).classified)


def distinct_recipients(spark: SparkSession, folder: str) -> DataFrame:
    return recipients.distinct_recipients(BillingContext(spark, folder).billable)


def mixed_type_recipients(spark: SparkSession, folder: str) -> DataFrame:
    return recipients.mixed_type_recipients(BillingContext(spark, folder).billable)


def recipient_routing(spark: SparkSession, folder: str) -> DataFrame:
    return BillingContext(spark, folder).routing.select(
        "recipient_key", "client_type", "recipient", "to", "mixed_types"
    )


def processing_order(spark: SparkSession, folder: str) -> DataFrame:
    """Billable orders ranked: recipients by first order, then their orders together."""
    ctx = BillingContext(spark, folder)
    return recipients.processing_order(ctx.billable.select("line", "recipient_key", "type_rank")).select(
        "line", "recipient_key", "rank"
    )


def unpivot_quantities(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.unpivot_quantities(BillingContext(spark, folder).ledger)


def price_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog table as stored, positions tying items to quantity columns."""
    ctx = BillingContext(spark, folder)
    return ctx.table("price_catalog").select(
        F.col("item_pos").cast("int"), "item_code", "designation", F.col("unit_price").cast("decimal(18,2)")
    )


def price_line_items(spark: SparkSession, folder: str) -> DataFrame:
    ctx = BillingContext(spark, folder)
    return pricing.price_line_items(ctx.pending, ctx.catalog)


def order_details(spark: SparkSession, folder: str) -> DataFrame:
    ctx = BillingContext(spark, folder)
    return pricing.order_details(ctx.ledger, ctx.catalog)


def format_money(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid service row's total recomputed and printed as money text."""
    ctx = BillingContext(spark, folder)
    return pricing.order_amounts(ctx.ledger, ctx.catalog)


def total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    ctx = BillingContext(spark, folder)
    return pricing.total_mismatches(ctx.ledger, ctx.catalog)


def pending_amount_by_recipient(spark: SparkSession, folder: str) -> DataFrame:
    ctx = BillingContext(spark, folder)
    return pricing.pending_amount_by_recipient(ctx.pending, ctx.catalog)


def double_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows typed twice: every column but ``line`` repeats an earlier row.

    A billing run treats each copy as its own order, so these are the rows to
    check before billing.
    """
    return reports.double_entries(BillingContext(spark, folder).ledger)


def used_receipt_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return numbering.used_receipt_numbers(BillingContext(spark, folder).ledger)


def duplicate_receipt_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return numbering.duplicate_receipt_numbers(BillingContext(spark, folder).ledger)


def archive_ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    ctx = BillingContext(spark, folder)
    return numbering.archive_ledger_reconciliation(ctx.ledger, ctx.archive_files)


def archive_scan(spark: SparkSession, folder: str) -> DataFrame:
    return archive.archive_scan(BillingContext(spark, folder).archive_files)


def archive_high_water(spark: SparkSession, folder: str) -> DataFrame:
    return archive.archive_high_water(BillingContext(spark, folder).archive_files)


def parse_receipt_number(spark: SparkSession, folder: str) -> DataFrame:
    return archive.parse_archive(BillingContext(spark, folder).archive_files)


def format_receipt_number(spark: SparkSession, folder: str) -> DataFrame:
    return archive.rebuilt_receipt_numbers(BillingContext(spark, folder).archive_files)


def billing_period(spark: SparkSession, folder: str) -> DataFrame:
    """The billing month of each earlier run's assignment, from its issue time."""
    runs = BillingContext(spark, folder).run_assignments
    return runs.select("run_id", "line", period_of("assigned_at").alias("period"))


def due_date(spark: SparkSession, folder: str) -> DataFrame:
    runs = BillingContext(spark, folder).run_assignments
    return runs.select(
        "run_id", "line", F.to_date("assigned_at").alias("issue_date"), due_of("assigned_at").alias("due_date")
    )


def french_date_label(spark: SparkSession, folder: str) -> DataFrame:
    runs = BillingContext(spark, folder).run_assignments
    return runs.select(
        "run_id",
        "line",
        label_of("assigned_at").alias("issue_label"),
        label_of(due_of("assigned_at")).alias("due_label"),
    )


# What the jobs above return, stated in SQL over the same tables; the tests
# run each job and its statement on one folder and compare the rows.

RUN_PREVIEW_SQL = with_ctes(PENDING, DIRECTORY, CLASSIFIED) + """SELECT
  CAST(count(*) AS BIGINT) AS pending,
  CAST(count(type_rank) AS BIGINT) AS billable,
  CAST(count(*) FILTER (WHERE type_rank = 0) AS BIGINT) AS asso,
  CAST(count(*) FILTER (WHERE type_rank = 1) AS BIGINT) AS inte,
  CAST(count(*) FILTER (WHERE type_rank = 2) AS BIGINT) AS exte
FROM classified"""

BACKLOG_COUNTS_SQL = with_ctes(STRICT) + """SELECT CAST(count(*) AS BIGINT) AS total,
  CAST(count(*) FILTER (WHERE client_type = 'Asso') AS BIGINT) AS asso,
  CAST(count(*) FILTER (WHERE client_type = 'Inté') AS BIGINT) AS inte
FROM strict_pending"""

ORDERS_PER_RECIPIENT_SQL = with_ctes(STRICT) + (
    "SELECT client_type, recipient, CAST(count(*) AS BIGINT) AS n_orders, min(line) AS first_line "
    "FROM strict_pending GROUP BY client_type, recipient"
)

TOP_RECIPIENTS_SQL = with_ctes(STRICT, TOP) + (
    "SELECT client_type, place, recipient, CAST(n_orders AS BIGINT) AS n_orders FROM top"
)

BACKLOG_REPORT_SQL = with_ctes(STRICT, TOP) + """SELECT t.client_type, t.place, t.recipient,
  CAST(t.n_orders AS BIGINT) AS n_orders,
  CAST((SELECT count(*) FROM strict_pending) AS BIGINT) AS total,
  CAST((SELECT count(*) FROM strict_pending WHERE client_type = 'Asso') AS BIGINT) AS asso,
  CAST((SELECT count(*) FROM strict_pending WHERE client_type = 'Inté') AS BIGINT) AS inte
FROM top t"""

DISTINCT_RECIPIENTS_SQL = with_ctes(PENDING, DIRECTORY, CLASSIFIED) + """SELECT recipient_key, recipient,
  CAST(first_type_rank AS INTEGER) AS first_type_rank, first_line,
  row_number() OVER (ORDER BY first_type_rank, first_line) AS position, n_types
FROM (
  SELECT recipient_key,
         arg_min(recipient, type_rank * 1000000000000 + line) AS recipient,
         arg_min(type_rank, type_rank * 1000000000000 + line) AS first_type_rank,
         arg_min(line, type_rank * 1000000000000 + line) AS first_line,
         CAST(count(DISTINCT type_rank) AS BIGINT) AS n_types
  FROM billable GROUP BY recipient_key
)"""

MIXED_TYPE_RECIPIENTS_SQL = with_ctes(PENDING, DIRECTORY, CLASSIFIED) + """SELECT recipient_key,
  list_sort(list(DISTINCT CAST(type_rank AS INTEGER))) AS types, CAST(count(*) AS BIGINT) AS n_orders
FROM billable GROUP BY recipient_key HAVING count(DISTINCT type_rank) > 1"""

RECIPIENT_ROUTING_SQL = with_ctes(PENDING, DIRECTORY, CLASSIFIED, ROUTING) + (
    'SELECT recipient_key, client_type, recipient, "to", mixed_types FROM routing'
)

PROCESSING_ORDER_SQL = with_ctes(PENDING, DIRECTORY, CLASSIFIED) + """SELECT line, recipient_key,
  row_number() OVER (ORDER BY first_pos, type_rank, line) AS rank
FROM (SELECT *, min(type_rank * 1000000000000 + line) OVER (PARTITION BY recipient_key) AS first_pos FROM billable)"""

UNPIVOT_QUANTITIES_SQL = "\nUNION ALL\n".join(
    f"SELECT line, '{c}' AS item_code, {c} AS quantity_text FROM order_ledger WHERE coalesce({c}, '') <> ''"
    for c in QTY_COLUMNS
)

PRICE_LINE_ITEMS_SQL = with_ctes(PENDING, items_cte(f"(SELECT * FROM pending WHERE {QTY_OK})")) + (
    "SELECT line, CAST(item_pos AS INTEGER) AS item_pos, quantity, unit_price, line_total FROM priced"
)

ORDER_DETAILS_SQL = with_ctes(SERVICES, items_cte("services")) + """SELECT p.line, CAST(p.item_pos AS INTEGER) AS item_pos,
  p.quantity, p.designation, p.unit_price, p.line_total, s.total_text, s.recipient
FROM priced p JOIN services s ON p.line = s.line"""

FORMAT_MONEY_SQL = with_ctes(SERVICES, items_cte("services"), AMOUNTS) + (
    f"SELECT line, amount, {money_sql('amount')} AS amount_text FROM amounts"
)

TOTAL_MISMATCHES_SQL = with_ctes(SERVICES, items_cte("services"), AMOUNTS) + f"""SELECT line, total_text,
  amount AS computed, {money_sql('amount')} AS computed_text
FROM amounts WHERE total_text IS NULL OR total_text <> {money_sql('amount')}"""

PENDING_AMOUNT_BY_RECIPIENT_SQL = with_ctes(
    PENDING, f"valid AS (SELECT * FROM pending WHERE {QTY_OK})", items_cte("valid")
) + """SELECT v.recipient_key, CAST(count(DISTINCT v.line) AS BIGINT) AS n_orders,
  CAST(coalesce(sum(p.line_total), 0) AS DECIMAL(18,2)) AS amount
FROM valid v LEFT JOIN priced p ON v.line = p.line GROUP BY v.recipient_key"""

PRICE_CATALOG_SQL = (
    "SELECT CAST(item_pos AS INTEGER) AS item_pos, item_code, designation, "
    "CAST(unit_price AS DECIMAL(18,2)) AS unit_price FROM price_catalog"
)

USED_RECEIPT_NUMBERS_SQL = "SELECT DISTINCT receipt_no FROM order_ledger WHERE coalesce(receipt_no, '') <> ''"

DUPLICATE_RECEIPT_NUMBERS_SQL = """SELECT receipt_no, CAST(count(*) AS BIGINT) AS n_lines, min(line) AS first_line
FROM order_ledger WHERE coalesce(receipt_no, '') <> '' GROUP BY receipt_no HAVING count(*) > 1"""

ARCHIVE_LEDGER_RECONCILIATION_SQL = r"""WITH a AS (
  SELECT DISTINCT regexp_extract(path, '([0-9]{4}-[0-9]{2}-[0-9]{4,})\.pdf$', 1) AS receipt_no
  FROM archive_files WHERE regexp_matches(path, '(^|/)[0-9]{4}-[0-9]{2}-[0-9]{4,}\.pdf$')
), l AS (SELECT DISTINCT receipt_no FROM order_ledger WHERE coalesce(receipt_no, '') <> '')
SELECT receipt_no, 'archive_only' AS side FROM a WHERE receipt_no NOT IN (SELECT receipt_no FROM l)
UNION ALL
SELECT receipt_no, 'ledger_only' AS side FROM l WHERE receipt_no NOT IN (SELECT receipt_no FROM a)"""

ARCHIVE_SCAN_SQL = r"""SELECT file_id, split_part(path, '/', 2) AS period, regexp_extract(path, '[^/]*$') AS file_name
FROM archive_files WHERE regexp_matches(path, '^factures/[0-9]{4}-[0-9]{2}/[^/]*\.pdf$')"""

ARCHIVE_HIGH_WATER_SQL = r"""SELECT regexp_extract(path, '^factures/(.*)/[^/]*$', 1) AS period,
  CAST(coalesce(max(CASE WHEN regexp_matches(path, '/[^/]*-[0-9]+\.pdf$')
                         THEN CAST(regexp_extract(path, '-([0-9]+)\.pdf$', 1) AS BIGINT) END), 0) AS BIGINT) AS high_water
FROM archive_files WHERE regexp_matches(path, '^factures/.*/[^/]*$') GROUP BY 1"""

PARSE_RECEIPT_NUMBER_SQL = r"""SELECT file_id,
  CASE WHEN regexp_matches(path, '^factures/.*/[^/]*$') THEN regexp_extract(path, '^factures/(.*)/[^/]*$', 1) END AS period,
  regexp_extract(path, '[^/]*$') AS file_name,
  CASE WHEN regexp_matches(regexp_extract(path, '[^/]*$'), '-[0-9]+\.pdf$')
       THEN CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '-([0-9]+)\.pdf$', 1) AS BIGINT) END AS seq
FROM archive_files"""

FORMAT_RECEIPT_NUMBER_SQL = r"""SELECT file_id, period, seq, printf('%s-%04d', period, seq) AS receipt_no FROM (
  SELECT file_id, regexp_extract(path, '^factures/(.*)/[^/]*$', 1) AS period,
         CAST(regexp_extract(path, '-([0-9]+)\.pdf$', 1) AS BIGINT) AS seq
  FROM archive_files WHERE regexp_matches(path, '^factures/.*/[^/]*-[0-9]+\.pdf$'))"""

BILLING_PERIOD_SQL = "SELECT run_id, line, strftime(assigned_at, '%Y-%m') AS period FROM run_assignments"

DUE_DATE_SQL = (
    "SELECT run_id, line, CAST(assigned_at AS DATE) AS issue_date, "
    "CAST(CAST(assigned_at AS DATE) + INTERVAL 14 DAY AS DATE) AS due_date FROM run_assignments"
)

FRENCH_DATE_LABEL_SQL = f"""SELECT run_id, line,
  {date_label_sql('CAST(assigned_at AS DATE)')} AS issue_label,
  {date_label_sql('CAST(CAST(assigned_at AS DATE) + INTERVAL 14 DAY AS DATE)')} AS due_label
FROM run_assignments"""

DOUBLE_ENTRIES_SQL = f"""WITH g AS (
  SELECT {", ".join(LEDGER_VALUE_COLUMNS)}, min(line) AS first_line, CAST(count(*) AS BIGINT) AS n_copies
  FROM order_ledger GROUP BY ALL HAVING count(*) > 1
)
SELECT l.line, g.first_line, g.n_copies FROM order_ledger l JOIN g
  ON {" AND ".join(f"l.{c} IS NOT DISTINCT FROM g.{c}" for c in LEDGER_VALUE_COLUMNS)}
WHERE l.line > g.first_line"""


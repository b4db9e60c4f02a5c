"""Jobs that look for what an audit would ask about: missing numbers, odd totals, where files came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facturo.operators import audit
from facturo.plans.clients import TYPED_AMOUNT_SQL
from facturo.plans.context import BillingContext
from facturo.plans.sql_parts import QTY_COLUMNS, QTY_OK, qty_value_sql


def invoice_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing ranges in each month's invoice numbers."""
    ctx = BillingContext(spark, folder)
    return audit.invoice_number_gaps(audit.numbers_in_use(ctx.ledger, ctx.archive_files, ctx.run_assignments))


def archive_file_runs(spark: SparkSession, folder: str) -> DataFrame:
    """For each archived file, the last billing run before it was changed."""
    ctx = BillingContext(spark, folder)
    return audit.archive_file_runs(ctx.archive_files, ctx.run_assignments)


def unusual_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose typed total is far from what such orders usually cost."""
    ctx = BillingContext(spark, folder)
    return audit.unusual_totals(ctx.ledger, ctx.catalog)


INVOICE_NUMBER_GAPS_SQL = r"""WITH numbers AS (
  SELECT trim(receipt_no, ' ') AS no FROM (
    SELECT receipt_no FROM order_ledger UNION ALL SELECT receipt_no FROM run_assignments
    UNION ALL SELECT regexp_replace(string_split(path, '/')[-1], '\.pdf$', '') FROM archive_files
              WHERE ends_with(string_split(path, '/')[-1], '.pdf'))
), used AS (
  SELECT DISTINCT no[1:7] AS period, CAST(no[9:] AS BIGINT) AS n FROM numbers
  WHERE regexp_full_match(no, '[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{4,9}')
), steps AS (
  SELECT period, n, lag(n, 1, 0) OVER (PARTITION BY period ORDER BY n) AS before FROM used WHERE n > 0
)
SELECT period, before + 1 AS first_missing, n - 1 AS last_missing, n - before - 1 AS n_missing FROM steps WHERE n > before + 1"""

ARCHIVE_FILE_RUNS_SQL = """WITH runs AS (
  SELECT assigned_at AS run_at, max(run_id) AS run_id FROM run_assignments WHERE assigned_at IS NOT NULL GROUP BY 1
)
SELECT f.file_id, f.path, r.run_id, r.run_at FROM archive_files f ASOF LEFT JOIN runs r ON f.modified_at >= r.run_at"""

COMPUTED_SQL = " + ".join(
    f"coalesce(({qty_value_sql(c)}) * (SELECT unit_price FROM price_catalog WHERE item_code = '{c}'), 0)" for c in QTY_COLUMNS
)

# With the middle ratio of each month; the job's may be a neighbour of it.
UNUSUAL_TOTALS_SQL = f"""WITH orders AS (
  SELECT line, CASE WHEN regexp_matches(receipt_no, '^[0-9]{{4}}-(0[1-9]|1[0-2])-') THEN receipt_no[1:7] END AS invoice_month,
         total_text, {TYPED_AMOUNT_SQL} AS amount, CAST({COMPUTED_SQL} AS DECIMAL(38,2)) AS computed
  FROM order_ledger WHERE entry_type = 'Prestation' AND {QTY_OK}
), ratios AS (
  SELECT *, CAST(amount AS DOUBLE) / CAST(computed AS DOUBLE) AS ratio FROM orders WHERE amount IS NOT NULL AND computed > 0
), typical AS (
  SELECT *, quantile_disc(ratio, 0.5) OVER (PARTITION BY invoice_month) AS typical_ratio FROM ratios
)
SELECT * EXCLUDE (ratio) FROM typical WHERE ratio < typical_ratio / 2 OR ratio > typical_ratio * 2"""

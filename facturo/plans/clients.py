"""Jobs about clients: likely misspellings, account statements and how many were invoiced."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from facturo.operators import clients
from facturo.plans.context import BillingContext
from facturo.sinks.writers import scratch_root


def client_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of ledger clients that are probably one client, written differently or misspelt."""
    return clients.client_name_matches(BillingContext(spark, folder).ledger)


def running_client_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Account statement of every client: each invoice with what the client owed after it."""
    ctx = BillingContext(spark, folder)
    return clients.running_client_balance(ctx.ledger, ctx.run.paid_methods)


def store_client_months(ledger: DataFrame, root: str, load: str) -> None:
    """Add the invoices of ``ledger`` to the monthly summaries below ``root``.

    ``ledger`` holds new rows only, such as those of a new month; earlier ones
    are not read again. A ``load`` that is stored again replaces itself.
    """
    clients.month_sketches(ledger).write.mode("overwrite").parquet(os.path.join(root, f"load={load}"))


def client_reach_from(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clients in any range of months, from the stored summaries alone."""
    stored = spark.read.schema("invoice_month string, clients binary, load string").parquet(root)
    return clients.client_reach(stored)


def client_reach(spark: SparkSession, folder: str) -> DataFrame:
    """How many different clients were invoiced in any range of months."""
    root = scratch_root(spark, "client_months")
    store_client_months(BillingContext(spark, folder).ledger, root, "ledger")
    return client_reach_from(spark, root)


CLIENT_NAME_MATCHES_SQL = r"""WITH clients AS (
  SELECT lower(recipient) AS key, count(*) AS n,
         trim(regexp_replace(strip_accents(lower(recipient)), '\s+', ' ', 'g')) AS name
  FROM order_ledger WHERE recipient IS NOT NULL GROUP BY 1
), pairs AS (
  SELECT a.key AS key_a, b.key AS key_b, a.n AS n_orders_a, b.n AS n_orders_b,
         CASE WHEN a.name = b.name THEN 0
              WHEN length(a.name) >= 5 AND length(b.name) >= 5 AND damerau_levenshtein(a.name, b.name) = 1 THEN 1
         END AS slips
  FROM clients a JOIN clients b ON a.key < b.key AND a.name <> '' AND b.name <> ''
)
SELECT key_a, key_b, slips, n_orders_a, n_orders_b FROM pairs WHERE slips IS NOT NULL"""

TYPED_AMOUNT_SQL = r"""CASE WHEN regexp_full_match(regexp_replace(regexp_replace(total_text, '[\s\x{00A0}\x{202F}]', '', 'g'), '€$', ''), '[+-]?[0-9]{1,16}([.,][0-9]{2})?')
  THEN CAST(replace(regexp_replace(regexp_replace(total_text, '[\s\x{00A0}\x{202F}]', '', 'g'), '€$', ''), ',', '.') AS DECIMAL(18,2)) END"""

RUNNING_CLIENT_BALANCE_SQL = f"""WITH invoices AS (
  SELECT min(line) AS line, * EXCLUDE (line) FROM order_ledger WHERE coalesce(receipt_no, '') <> '' GROUP BY ALL
), amounts AS (
  SELECT line, lower(recipient) AS recipient_key, receipt_no, {TYPED_AMOUNT_SQL} AS amount,
         coalesce(payment, '') IN ('Virement', 'Lydia Pro', 'Chèque') AS paid
  FROM invoices
)
SELECT line, recipient_key, receipt_no, amount,
       CAST(coalesce(sum(CASE WHEN NOT paid THEN amount END) OVER (PARTITION BY recipient_key ORDER BY line), 0) AS DECIMAL(38,2)) AS balance
FROM amounts"""

# Exact counts; the job's may lie up to 5% beside them.
EXACT_CLIENT_REACH_SQL = r"""WITH invoices AS (
  SELECT DISTINCT receipt_no[1:7] AS month, lower(recipient) AS key FROM order_ledger
  WHERE regexp_matches(receipt_no, '^[0-9]{4}-(0[1-9]|1[0-2])-')
), months AS (SELECT DISTINCT month FROM invoices)
SELECT a.month AS first_month, b.month AS last_month, count(DISTINCT i.key) AS n_clients
FROM months a JOIN months b ON a.month <= b.month JOIN invoices i ON i.month BETWEEN a.month AND b.month
GROUP BY ALL"""

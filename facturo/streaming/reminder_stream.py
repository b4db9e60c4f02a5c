"""One reminder for each invoice that is still unpaid some days after it was due.

Billing runs stream in and are stored. On each day the job lists the invoices
whose day has come, reads from the ledger whether they are paid by now, and
adds reminders for the others. Nothing is sent.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.functions.invoices import is_paid
from facturo.functions.text import recipient_key
from facturo.plans.billing import write_once
from facturo.settings import BillingRun
from facturo.sinks.writers import path_exists, scratch_root
from facturo.sources import tables
from facturo.streaming.table_stream import run_batches, stream_table

# Days between the day an invoice is due and its reminder.
PATIENCE_DAYS = 14
# A day after all reminders.
LAST_DAY = dt.date(9999, 12, 31)


class ReminderStream:
    """Keeps reminders for the invoices of the tables in ``folder`` below ``out_root``.

    ``assigned/batch_id=<n>`` has the invoices of each batch, ``reminders/day=<d>`` the
    reminders of each day on which the job ran. A day's reminders are written
    once, and no invoice gets one that has one from another day.
    """

    def __init__(self, spark: SparkSession, folder: str, out_root: str, run: BillingRun | None = None):
        self.spark, self.folder, self.out_root, self.run = spark, folder, out_root, run or BillingRun()

    def store(self, batch: DataFrame, batch_id: int) -> None:
        assigned = batch.select("line", "receipt_no", F.to_date("assigned_at").alias("assigned_on")).distinct()
        assigned.write.mode("overwrite").parquet(os.path.join(self.out_root, "assigned", f"batch_id={batch_id}"))

    def reminders(self) -> DataFrame:
        """All reminders so far: ``receipt_no, recipient_key, first_line, due_date, remind_on``."""
        schema = "receipt_no string, recipient_key string, first_line long, due_date date, remind_on date, day date"
        path = os.path.join(self.out_root, "reminders")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def due(self, day: dt.date) -> DataFrame:
        """Invoices whose reminder day has come by ``day`` and that the ledger does not show as paid."""
        wait = self.run.payment_term_days + PATIENCE_DAYS
        assigned = self.spark.read.parquet(os.path.join(self.out_root, "assigned")).where(
            F.col("assigned_on") <= day - dt.timedelta(days=wait)
        )
        ledger = tables.read_table(self.spark, self.folder, tables.ORDER_LEDGER).select(
            "line", recipient_key().alias("recipient_key"), is_paid(self.run.paid_methods).alias("paid")
        )
        invoices = assigned.join(ledger, "line").groupBy("receipt_no", "recipient_key").agg(
            F.min("line").alias("first_line"), F.min("assigned_on").alias("first_day"), F.every("paid").alias("paid")
        )
        return invoices.where("not paid").select(
            "receipt_no", "recipient_key", "first_line",
            F.date_add("first_day", self.run.payment_term_days).alias("due_date"), F.date_add("first_day", wait).alias("remind_on"),
        )

    def run_day(self, day: dt.date, max_files_per_trigger: int | None = None) -> DataFrame:
        """Store the billing runs that have arrived, then add the reminders of ``day``; returns all of them."""
        path = tables.table_path(self.folder, tables.RUN_ASSIGNMENTS)
        stream = stream_table(self.spark, path, max_files_per_trigger=max_files_per_trigger)
        run_batches(stream, self.store, os.path.join(self.out_root, "checkpoint"))

        def new() -> DataFrame:
            known = self.reminders().where(F.col("day") != day).select(
                F.col("receipt_no").alias("_no"), F.col("recipient_key").alias("_key")
            )
            same = (F.col("receipt_no") == F.col("_no")) & F.col("recipient_key").eqNullSafe(F.col("_key"))
            return self.due(day).join(known, same, "left_anti")

        write_once(self.spark, new, os.path.join(self.out_root, "reminders", f"day={day}"))
        return self.reminders().drop("day")


def payment_reminders_stream(spark: SparkSession, folder: str) -> DataFrame:
    """All reminders for the billing runs that have arrived, once every reminder day has passed."""
    return ReminderStream(spark, folder, scratch_root(spark, "payment_reminders_stream")).run_day(LAST_DAY)


PAYMENT_REMINDERS_STREAM_SQL = """WITH invoices AS (
  SELECT a.receipt_no, lower(l.recipient) AS recipient_key, min(l.line) AS first_line,
         CAST(min(a.assigned_at) AS DATE) + 14 AS due_date,
         bool_or(coalesce(l.payment, '') NOT IN ('Virement', 'Lydia Pro', 'Chèque')) AS unpaid
  FROM run_assignments a JOIN order_ledger l USING (line) GROUP BY 1, 2
)
SELECT receipt_no, recipient_key, first_line, due_date, due_date + 14 AS remind_on FROM invoices WHERE unpaid"""

"""Ledger rows as a stream of appended files, with backlog counts and billing kept current.

The ledger table is read with ``readStream``; every new file is a micro-batch.
Both queries run with ``trigger(availableNow=True)``: they process what has
arrived and stop, so a scheduler can run them as often as it likes, and the
checkpoint folder makes every restart continue where the last one stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.functions.text import is_filled
from facturo.operators import recipients, reports, selection
from facturo.operators.joins import broadcast_if_small
from facturo.plans.billing import RunOutput, numbered_orders, write_documents_and_messages, write_once
from facturo.plans.context import BillingContext
from facturo.plans.reports import BACKLOG_COUNTS_SQL
from facturo.schema import LEDGER_SCHEMA
from facturo.settings import BillingRun
from facturo.sinks.writers import is_committed, path_exists, scratch_root, write_table
from facturo.sources import tables
from facturo.streaming.table_stream import run_batches, stream_table


def read_ledger_stream(spark: SparkSession, ledger_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ledger as a stream of appended Parquet files."""
    return stream_table(spark, ledger_path, LEDGER_SCHEMA, max_files_per_trigger)


def backlog_counts_stream_to(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Keep the strict backlog counts of the streamed ledger in ``out_root/backlog``.

    The running totals are Spark streaming aggregation state; after each
    batch the one-row result replaces the stored one.
    """
    stream = read_ledger_stream(spark, tables.table_path(folder, tables.ORDER_LEDGER))
    counts = reports.backlog_counts(stream)
    target = os.path.join(out_root, "backlog")

    def store(batch: DataFrame, _batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(target)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", os.path.join(out_root, "checkpoint", "backlog"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(target)


class StreamBiller:
    """Bills the orders of each micro-batch: numbers first, then invoices and messages.

    Per batch: billable orders of the new rows (the directory is a static
    lookup), less lines an earlier batch already numbered; processing order
    within the batch; free numbers above the archive's high-water mark that
    neither the ledger nor an earlier batch holds. The ledger's numbers are read
    once, when the stream starts; later rows bring their own. The numbered orders are
    written to ``assignments/batch_id=<n>`` before anything else, and the
    batch's invoices (``documents/period=/run_id=<n>``) and one message per
    client (``outbox/run_id=<n>``) are built from that file. A batch replayed
    after a failure finds its committed numbers and reuses them, so no line is
    billed twice, and rewrites only its own output partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, out_root: str, run: BillingRun | None = None):
        self.spark = spark
        self.folder = folder
        self.out_root = out_root
        self.run = run or BillingRun()

    @property
    def assignments_path(self) -> str:
        return os.path.join(self.out_root, "assignments")

    def batch_path(self, batch_id: int) -> str:
        return os.path.join(self.assignments_path, f"batch_id={batch_id}")

    def routing_path(self, batch_id: int) -> str:
        return os.path.join(self.out_root, "routing", f"batch_id={batch_id}")

    def assignments(self, before: int | None = None) -> DataFrame:
        """Lines and numbers of every batch, or of those ``before`` one; none before the first.

        A batch starts only after the earlier ones have written theirs to the end.
        """
        schema = "line long, receipt_no string, batch_id long"
        if not path_exists(self.spark, self.assignments_path):
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(schema).parquet(self.assignments_path)
        return stored if before is None else stored.where(F.col("batch_id") < before)

    def numbers_in_use(self, ledger: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
        """The month's numbers that the ledger held at the start or that came with a batch since.

        Numbers of all months are stored, since a stream that goes on next month needs those too.
        """
        root = os.path.join(self.out_root, "numbers_in_use")
        for name, rows in (("start", ledger), (f"batch-{batch_id}", batch)):
            write_once(
                self.spark, lambda rows=rows: rows.where(is_filled("receipt_no")).select("receipt_no"), os.path.join(root, name)
            )
        stored = self.spark.read.schema("receipt_no string").parquet(os.path.join(root, "*"))
        return stored.where(F.col("receipt_no").startswith(self.run.period))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        ctx = BillingContext(spark, self.folder, self.run)
        pending = selection.pending_orders(batch, self.run.paid_methods)
        classified = selection.classify_pending(pending, ctx.directory)
        target = self.batch_path(batch_id)
        if not is_committed(spark, target):
            orders = selection.billed_orders(classified)
            earlier = self.assignments(before=batch_id)
            orders = orders.join(broadcast_if_small(earlier.select("line")), "line", "left_anti")
            taken = self.numbers_in_use(ctx.ledger, batch, batch_id).union(earlier.select("receipt_no"))
            write_table(numbered_orders(ctx, orders, taken), target)
        stored = spark.read.parquet(target)
        billable = selection.billable_orders(classified)
        clients = stored.select(F.col("recipient_key").alias("_key")).distinct()
        billable = billable.join(clients, billable["recipient_key"].eqNullSafe(clients["_key"]), "left_semi")
        routing = write_once(
            spark, lambda: recipients.recipient_routing(billable, ctx.directory), self.routing_path(batch_id)
        )
        out = RunOutput(self.out_root, str(batch_id))
        write_documents_and_messages(stored, routing, ctx.directory, self.run, ctx.issuer, out)

    def run_available(self, max_files_per_trigger: int | None = None) -> DataFrame:
        stream = read_ledger_stream(
            self.spark, tables.table_path(self.folder, tables.ORDER_LEDGER), max_files_per_trigger
        )
        run_batches(stream, self.process, os.path.join(self.out_root, "checkpoint", "billing"))
        return self.assignments().select("line", "receipt_no")


def backlog_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Backlog counts after streaming every ledger file that has arrived."""
    return backlog_counts_stream_to(spark, folder, scratch_root(spark, "backlog_counts_stream"))


def bill_new_orders_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Bill the streamed ledger's new orders; return every line numbered so far."""
    return StreamBiller(spark, folder, scratch_root(spark, "bill_new_orders_stream")).run_available()


# What the backlog stream ends with once every file has arrived, stated in SQL
# over the same ledger; it equals the batch backlog counts.
BACKLOG_COUNTS_STREAM_SQL = BACKLOG_COUNTS_SQL

"""The tables of one billing folder and the frames every job builds from them.

A :class:`BillingContext` only declares DataFrames; nothing runs until a job
asks for a result. Each frame is built once per context, so a job that needs
both the billable orders and the routing shares one ledger scan plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.operators import numbering, pricing, recipients, selection
from facturo.operators.joins import broadcast_if_small
from facturo.settings import BillingRun, Issuer, read_issuer
from facturo.sinks.writers import checkpoint_dir
from facturo.sources import tables
from facturo.sources.catalog import Catalog, read_catalog
from facturo.sources.directory import check_unique_keys, parse_directory


class BillingContext:
    """Lazy access to the tables in ``folder`` and the billing steps over them."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run: BillingRun | None = None,
        materialize: bool = False,
    ):
        """``materialize`` writes the classified pending orders once to the
        checkpoint folder, for jobs that read them several times (a billing
        run numbers, routes and rejects them), so the ledger is scanned once."""
        self.spark = spark
        self.folder = folder
        self.run = run or BillingRun()
        self.materialize = materialize

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.folder, name)

    # Sources

    @cached_property
    def ledger(self) -> DataFrame:
        return self.table(tables.ORDER_LEDGER)

    @cached_property
    def grid(self) -> DataFrame:
        return self.table(tables.LEDGER_GRID)

    @cached_property
    def directory_files(self) -> DataFrame:
        return self.table(tables.DIRECTORY_FILES)

    @cached_property
    def directory(self) -> DataFrame:
        """The parsed directory, marked for broadcast once its size is checked.

        A key that is written twice fails the job, since its orders would be
        billed twice. The checks run once per context; the mark stays on every projection
        of the directory, so each lookup join of the jobs broadcasts it.
        """
        parsed = parse_directory(self.directory_files)
        check_unique_keys(parsed)
        return broadcast_if_small(parsed)

    @cached_property
    def archive_files(self) -> DataFrame:
        return self.table(tables.ARCHIVE_FILES)

    @cached_property
    def run_assignments(self) -> DataFrame:
        return self.table(tables.RUN_ASSIGNMENTS)

    @cached_property
    def catalog(self) -> Catalog:
        return read_catalog(self.table(tables.PRICE_CATALOG))

    @cached_property
    def issuer(self) -> Issuer:
        return read_issuer(self.table(tables.ISSUER_SETTINGS))

    # Selection

    @cached_property
    def pending(self) -> DataFrame:
        return selection.pending_orders(self.ledger, self.run.paid_methods)

    @cached_property
    def classified(self) -> DataFrame:
        classified = selection.classify_pending(self.pending, self.directory)
        if self.materialize:
            checkpoint_dir(self.spark)
            classified = classified.checkpoint(eager=True)
        return classified

    @cached_property
    def billable(self) -> DataFrame:
        return selection.billable_orders(self.classified)

    @cached_property
    def billed(self) -> DataFrame:
        return selection.billed_orders(self.classified)

    @cached_property
    def routing(self) -> DataFrame:
        return recipients.recipient_routing(self.billable, self.directory)

    # Numbering

    @cached_property
    def ranked(self) -> DataFrame:
        """Billed orders in processing order, with ``rank`` from 1."""
        orders = self.billed.select("line", "recipient_key", "type_rank")
        return recipients.processing_order(orders)

    @cached_property
    def assignments(self) -> DataFrame:
        """``line, recipient_key, type_rank, rank, seq, receipt_no, period`` of this run."""
        assigned = numbering.assign_receipt_numbers(
            self.ranked, self.ledger, self.archive_files, self.run.period, self.run.max_seq
        )
        return assigned.withColumn("period", F.lit(self.run.period))

    # Pricing

    def with_items(self, orders: DataFrame) -> DataFrame:
        return pricing.with_items(orders, self.catalog)

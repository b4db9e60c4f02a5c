"""Billing jobs that write: bill everything, bill one association, resume a run.

A run first writes its numbered orders (``line``, ``receipt_no`` and every
field an invoice or message needs) to ``runs/<run_id>/assignments``, and the
per-client routing to ``runs/<run_id>/routing``. Invoice documents, the outbox
and its one-row-per-file attachments are built from those files; the rejected
orders and the new ledger snapshot come from the ledger. So:

* numbers are drawn once: a retry of the same run finds the committed file
  and reuses it instead of numbering again;
* every part of a message is a row of its own, so no row grows with the
  orders of a client;
* each output replaces only its own run's partition, so a retry rewrites the
  same output and earlier periods or runs are never touched;
* the ledger being read is never overwritten; the snapshot is a new dataset.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.functions.dates import billing_period
from facturo.functions.text import is_blank, is_service, recipient_key
from facturo.operators import documents, messages, numbering, pricing, recipients, selection
from facturo.operators.joins import broadcast_if_small
from facturo.plans.context import BillingContext
from facturo.plans.sql_parts import (
    BODIES,
    CLASSIFIED,
    DIRECTORY,
    ISSUE_PERIOD,
    NUMBERED,
    PENDING,
    QTY_OK,
    RANKED,
    ROUTING,
    setting_sql,
    with_ctes,
)
from facturo.schema import ASSOCIATION, LEDGER_COLUMNS, STUDENT
from facturo.settings import BillingRun, Issuer
from facturo.sinks.writers import is_committed, same_location, saved, scratch_root, write_table
from facturo.sources import tables

ASSIGNMENT_COLUMNS = ("line", "recipient_key", "type_rank", "rank", "seq", "receipt_no", "period")


@dataclass(frozen=True)
class RunOutput:
    """Where one billing run's results are written."""

    root: str
    run_id: str

    @property
    def assignments(self) -> str:
        return os.path.join(self.root, "runs", self.run_id, "assignments")

    @property
    def routing(self) -> str:
        return os.path.join(self.root, "runs", self.run_id, "routing")

    @property
    def documents(self) -> str:
        return os.path.join(self.root, "documents")

    @property
    def outbox(self) -> str:
        return os.path.join(self.root, "outbox")

    @property
    def outbox_attachments(self) -> str:
        return os.path.join(self.root, "outbox_attachments")

    @property
    def outbox_orders(self) -> str:
        return os.path.join(self.root, "outbox_orders")

    @property
    def invoice_texts(self) -> str:
        return os.path.join(self.root, "invoice_texts")

    @property
    def rejected(self) -> str:
        return os.path.join(self.root, "rejected")

    @property
    def ledger(self) -> str:
        return os.path.join(self.root, "ledger")

    def partition(self, table: str) -> str:
        return os.path.join(table, f"run_id={self.run_id}")


def write_ledger_snapshot(ctx: BillingContext, assigned: DataFrame, out: RunOutput) -> DataFrame:
    """New ledger with ``receipt_no`` set on the assigned lines, nothing else changed."""
    return write_ledger_rows(ctx, ledger_write_back(ctx.ledger, assigned), out)


def write_ledger_rows(ctx: BillingContext, snapshot: DataFrame, out: RunOutput) -> DataFrame:
    """Write ``snapshot`` as the run's ledger, never over the one being read."""
    source = tables.table_path(ctx.folder, tables.ORDER_LEDGER)
    if same_location(out.ledger, source) or same_location(source, out.ledger):
        raise ValueError("the ledger snapshot must not be written over the ledger being read")
    # Written straight to the run's folder: partitioning by run would sort the rows of a union first.
    write_table(snapshot, out.partition(out.ledger))
    return ctx.spark.read.parquet(out.partition(out.ledger))


def ledger_write_back(ledger: DataFrame, assigned: DataFrame) -> DataFrame:
    """Every ledger row; assigned lines take their new receipt number.

    The assignments are one row per line, so the left join keeps the row
    count. Small assignments are broadcast after a size check, so the ledger
    is not shuffled; large ones meet it in a shuffle join on ``line``, a
    unique key with no skew.
    """
    new = broadcast_if_small(assigned.select("line", F.col("receipt_no").alias("_new_receipt_no")))
    joined = ledger.join(new, "line", "left")
    cols = [
        F.coalesce(F.col("_new_receipt_no"), F.col("receipt_no")).alias("receipt_no") if c == "receipt_no" else F.col(c)
        for c in LEDGER_COLUMNS
    ]
    return joined.select(*cols)


# What a run stores about each numbered order: the numbering and every field
# its invoice and message need, so that those outputs read only the run's files.
ORDER_COLUMNS = ASSIGNMENT_COLUMNS + ("order_date", "description", "total_text", "items")


def write_once(spark: SparkSession, build: Callable[[], DataFrame], path: str) -> DataFrame:
    """Build and write a table to ``path`` unless a committed copy is there; return what is stored."""
    if not is_committed(spark, path):
        write_table(build(), path)
    return spark.read.parquet(path)


def numbered_orders(ctx: BillingContext, orders: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """``orders`` (billed rows with ``recipient_key`` and ``type_rank``) numbered in processing order.

    Returns :data:`ORDER_COLUMNS`. ``taken`` holds the ``receipt_no`` values
    that are not free (by default the ledger's).
    """
    rows = orders.select(
        "line", "recipient_key", "type_rank", "order_date", "description", "total_text",
        pricing.line_items(ctx.catalog).alias("items"),
    )
    numbered = numbering.assign_receipt_numbers(
        recipients.processing_order(rows),
        ctx.ledger if taken is None else taken,
        ctx.archive_files,
        ctx.run.period,
        ctx.run.max_seq,
    )
    return numbered.withColumn("period", F.lit(ctx.run.period)).select(*ORDER_COLUMNS)


def write_documents(
    stored: DataFrame,
    routing: DataFrame,
    directory: DataFrame,
    run: BillingRun,
    issuer: Issuer,
    out: RunOutput,
    issue_date: Column | None = None,
) -> None:
    """Write the invoices of a run's stored numbered orders to ``documents/period=/run_id=``.

    Invoices are dated ``issue_date`` (a column, for orders numbered on
    different days) or the run's issue date.
    """
    orders = documents.with_bill_to(stored, routing, directory)
    docs = documents.receipt_documents(orders, run, issuer, issue_date=issue_date)
    write_table(docs.withColumn("run_id", F.lit(out.run_id)), out.documents, ["period", "run_id"])


def write_messages(stored: DataFrame, routing: DataFrame, issuer: Issuer, out: RunOutput) -> None:
    """Write the messages of a run's stored numbered orders, in parts whose rows stay small.

    ``outbox`` has one row per client, ``outbox_orders`` one per order that
    its message lists, ``outbox_attachments`` one per invoice file; each is
    written to its ``run_id=`` partition. :func:`read_outbox` joins them.
    """
    positioned = messages.positions(stored)
    parts = {
        out.outbox: messages.message_headers(stored, routing, issuer),
        out.outbox_orders: messages.order_rows(positioned),
        out.outbox_attachments: messages.attachment_rows(positioned),
    }
    for path, rows in parts.items():
        write_table(rows.withColumn("run_id", F.lit(out.run_id)), path, ["run_id"])


def read_outbox(spark: SparkSession, out: RunOutput) -> DataFrame:
    """A run's whole messages: ``recipient_key, subject, sender, to, body, attachments``."""
    tables = (out.outbox, out.outbox_orders, out.outbox_attachments)
    return messages.assembled(*[spark.read.parquet(out.partition(table)) for table in tables])


def write_documents_and_messages(
    stored: DataFrame,
    routing: DataFrame,
    directory: DataFrame,
    run: BillingRun,
    issuer: Issuer,
    out: RunOutput,
) -> None:
    """Write the invoices and messages of a run's stored numbered orders.

    ``stored`` holds :data:`ORDER_COLUMNS` as written by the run; ``routing``
    the per-client routing. Each output replaces only that run's partitions.
    """
    write_documents(stored, routing, directory, run, issuer, out)
    write_messages(stored, routing, issuer, out)


# The outputs a billing run can write after its numbers.
DOCUMENTS, OUTBOX, REJECTED, LEDGER = "documents", "outbox", "rejected", "ledger"
ALL_OUTPUTS = (DOCUMENTS, OUTBOX, REJECTED, LEDGER)


def check_outputs(outputs: tuple[str, ...]) -> None:
    unknown = set(outputs) - set(ALL_OUTPUTS)
    if unknown:
        raise ValueError(f"unknown billing outputs: {sorted(unknown)}")


def check_period(stored: DataFrame, run: BillingRun, run_id: str) -> None:
    """Fail when ``run_id`` belongs to a run of another month."""
    if not stored.where(F.col("period") != run.period).isEmpty():
        raise ValueError(f"run {run_id!r} has numbered orders of another period than {run.period}")


def bill_all_to(
    spark: SparkSession,
    folder: str,
    out_root: str,
    run_id: str,
    run: BillingRun | None = None,
    outputs: tuple[str, ...] = ALL_OUTPUTS,
) -> DataFrame:
    """Bill every billable order and write the run's outputs under ``out_root``.

    The numbered orders (with their items, date, description and typed total)
    are written first, once per run, and so is the per-client routing when a
    document or message needs it; documents and messages are built from those
    files alone, and the rejected orders and the ledger snapshot from the
    ledger. ``outputs`` chooses which of :data:`ALL_OUTPUTS` to write (all by
    default); the numbers are always written first. A retry gives the same
    ``run_id`` and gets the same numbers; every new run needs a new one. Returns the run's
    assignments: ``line, recipient_key, type_rank, rank, seq, receipt_no,
    period``.
    """
    check_outputs(outputs)
    ctx = BillingContext(spark, folder, run, materialize=True)
    out = RunOutput(out_root, run_id)
    stored = write_once(spark, lambda: numbered_orders(ctx, ctx.billed), out.assignments)
    check_period(stored, ctx.run, run_id)
    if DOCUMENTS in outputs or OUTBOX in outputs:
        routing = write_once(spark, lambda: ctx.routing, out.routing)
        if DOCUMENTS in outputs:
            write_documents(stored, routing, ctx.directory, ctx.run, ctx.issuer, out)
        if OUTBOX in outputs:
            write_messages(stored, routing, ctx.issuer, out)
    if REJECTED in outputs:
        rejected = selection.rejected_orders(ctx.classified)
        write_table(rejected.withColumn("run_id", F.lit(run_id)), out.rejected, ["run_id"])
    assigned = stored.select(*ASSIGNMENT_COLUMNS)
    if LEDGER in outputs:
        write_ledger_snapshot(ctx, assigned, out)
    return assigned


def bill_all(spark: SparkSession, folder: str) -> DataFrame:
    """Bill every billable order into a new output folder; return the numbered orders."""
    assigned = bill_all_to(spark, folder, scratch_root(spark, "bill_all"), "1")
    return assigned.select("line", "recipient_key", "type_rank", "rank", "receipt_no", "period")


def archive_write(spark: SparkSession, folder: str) -> DataFrame:
    """Number every billable order, store its invoice under the month; return what is stored."""
    root = scratch_root(spark, "archive_write")
    bill_all_to(spark, folder, root, "1", outputs=(DOCUMENTS,))
    docs = spark.read.parquet(RunOutput(root, "1").documents)
    return docs.where(F.col("run_id") == "1").select(
        F.col("period").cast("string"), "receipt_no", "line", "file_name"
    )


def outbox_write(spark: SparkSession, folder: str) -> DataFrame:
    """Number every billable order, write one message per client; return the outbox as stored."""
    root = scratch_root(spark, "outbox_write")
    bill_all_to(spark, folder, root, "1", outputs=(OUTBOX,))
    return read_outbox(spark, RunOutput(root, "1"))


def outbox_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Number every billable order, write the outbox; return its one small row per client."""
    root = scratch_root(spark, "outbox_messages")
    bill_all_to(spark, folder, root, "1", outputs=(OUTBOX,))
    out = RunOutput(root, "1")
    return spark.read.parquet(out.partition(out.outbox)).select(
        "recipient_key", "subject", "sender", "to", "n_orders", "opening", "closing"
    )


def outbox_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Number every billable order, write the outbox; return the orders its messages list, one per row."""
    root = scratch_root(spark, "outbox_orders")
    bill_all_to(spark, folder, root, "1", outputs=(OUTBOX,))
    out = RunOutput(root, "1")
    return spark.read.parquet(out.partition(out.outbox_orders)).select("recipient_key", "position", "text")


def receipt_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number every billable order, store its invoice under its month; return the stored invoices."""
    root = scratch_root(spark, "receipt_documents")
    bill_all_to(spark, folder, root, "1", outputs=(DOCUMENTS,))
    return spark.read.parquet(RunOutput(root, "1").documents).drop("period", "file_name", "run_id")


def invoice_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Number every billable order, store the printable text of its invoice under its month; return the texts."""
    root = scratch_root(spark, "invoice_texts")
    bill_all_to(spark, folder, root, "1", outputs=(DOCUMENTS,))
    out, issuer = RunOutput(root, "1"), BillingContext(spark, folder).issuer
    texts = spark.read.parquet(out.documents).select(
        "line", "receipt_no", documents.invoice_text(issuer).alias("invoice_text"), "period", "run_id"
    )
    write_table(texts, out.invoice_texts, ["period", "run_id"])
    return spark.read.parquet(out.invoice_texts).select("line", "receipt_no", "invoice_text")


def outbox_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Number every billable order, write the outbox; return its attachments one row per file."""
    root = scratch_root(spark, "outbox_attachments")
    bill_all_to(spark, folder, root, "1", outputs=(OUTBOX,))
    out = RunOutput(root, "1")
    return spark.read.parquet(out.partition(out.outbox_attachments)).select(
        "recipient_key", "position", "file_name"
    )


def ledger_write_back_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number every billable order, write the new ledger snapshot; return it as stored."""
    root = scratch_root(spark, "ledger_write_back")
    bill_all_to(spark, folder, root, "1", outputs=(LEDGER,))
    out = RunOutput(root, "1")
    return spark.read.parquet(out.partition(out.ledger)).select(*LEDGER_COLUMNS)


def bill_association_to(
    spark: SparkSession,
    folder: str,
    out_root: str,
    name: str,
    run_id: str,
    run: BillingRun | None = None,
    outputs: tuple[str, ...] = (DOCUMENTS, OUTBOX, LEDGER),
) -> DataFrame:
    """Bill one association's rows that have no receipt, in sheet order, paid or not.

    Rows are the services whose lower-cased recipient is the association's
    key, of any client type or payment, with valid quantities. They are
    numbered by line, invoiced to the association's directory entry, and
    listed in one message to its treasurer. The association must be in the
    directory. ``outputs`` chooses what to write after the numbers: invoices,
    the message, the ledger snapshot. Returns ``line, rank, receipt_no``.
    """
    check_outputs(outputs)
    ctx = BillingContext(spark, folder, run)
    key = name.lower()
    entry = ctx.directory.where(F.col("org_key") == F.lit(key))
    if entry.limit(1).count() == 0:
        raise ValueError(f"association {name!r} is not in the directory")
    rows = ctx.ledger.where(
        (recipient_key() == F.lit(key)) & is_blank("receipt_no") & is_service()
    ).where(selection.quantities_valid())
    # Every row is billed as the association's: one client, addressed to its treasurer.
    orders = (
        rows.withColumn("recipient_key", recipient_key())
        .withColumn("type_rank", F.lit(0).cast("int"))
        .withColumn("client_type", F.lit(ASSOCIATION))
        .withColumn("contact", F.lit(None).cast("string"))
    )
    orders = saved(orders)
    out = RunOutput(out_root, run_id)
    stored = write_once(spark, lambda: numbered_orders(ctx, orders), out.assignments)
    check_period(stored, ctx.run, run_id)
    routing = write_once(spark, lambda: recipients.recipient_routing(orders, ctx.directory), out.routing)
    if DOCUMENTS in outputs:
        write_documents(stored, routing, ctx.directory, ctx.run, ctx.issuer, out)
    if OUTBOX in outputs:
        write_messages(stored, routing, ctx.issuer, out)
    if LEDGER in outputs:
        write_ledger_snapshot(ctx, stored.select(*ASSIGNMENT_COLUMNS), out)
    return stored.select("line", "rank", "receipt_no")


def bill_association(spark: SparkSession, folder: str, name: str = "pulsar") -> DataFrame:
    return bill_association_to(spark, folder, scratch_root(spark, "bill_association"), name, "1")


def resumable_rows(ledger: DataFrame, run_assignments: DataFrame) -> DataFrame:
    """Numbers given by earlier runs to lines that are still blank in the ledger."""
    blank = ledger.where(is_blank("receipt_no")).select("line")
    return run_assignments.join(blank, "line", "left_semi")


def resume_billing_run_to(spark: SparkSession, folder: str, out_root: str, run_id: str = "resume") -> DataFrame:
    """Finish stopped runs: write their numbers to a new snapshot, with documents and messages.

    No new number is drawn. When several runs numbered the same blank line,
    the earliest run's number is kept, so a line never gets two numbers. The
    chosen numbers are written first; the resumed orders, ranked in
    processing order and dated by their own assignment, are stored next, and
    the invoices and messages are built from that file.
    """
    ctx = BillingContext(spark, folder)
    found = resumable_rows(ctx.ledger, ctx.run_assignments)
    first = found.groupBy("line").agg(F.min(F.struct("run_id", "receipt_no", "assigned_at")).alias("a"))
    chosen = first.select("line", "a.run_id", "a.receipt_no", "a.assigned_at")
    out = RunOutput(out_root, run_id)
    assigned = write_once(spark, lambda: chosen, out.assignments)

    rows = ctx.ledger.drop("receipt_no").join(assigned.select("line", "receipt_no", "assigned_at"), "line")
    keys = selection.directory_keys(ctx.directory).withColumnRenamed("org_key", "_org_key")
    typed = rows.withColumn("recipient_key", recipient_key()).join(
        keys, F.col("recipient_key") == F.col("_org_key"), "left"
    )
    ctype = F.col("client_type")
    type_rank = (
        F.when((ctype == F.lit(ASSOCIATION)) & F.col("_org_key").isNotNull(), 0)
        .when(ctype == F.lit(STUDENT), 1)
        .otherwise(2)
    )
    orders = typed.withColumn("type_rank", type_rank.cast("int")).drop("_org_key")
    orders = saved(orders)

    def resumed() -> DataFrame:
        return recipients.processing_order(orders.select(
            "line", "recipient_key", "type_rank", "receipt_no", "assigned_at", "order_date", "description",
            "total_text", pricing.line_items(ctx.catalog).alias("items"),
            billing_period(F.col("assigned_at")).alias("period"),
        ))

    stored = write_once(spark, resumed, os.path.join(out.root, "runs", run_id, "orders"))
    routing = write_once(spark, lambda: recipients.recipient_routing(orders, ctx.directory), out.routing)
    write_documents(stored, routing, ctx.directory, ctx.run, ctx.issuer, out, issue_date=F.col("assigned_at"))
    write_messages(stored, routing, ctx.issuer, out)
    write_ledger_snapshot(ctx, assigned, out)
    return found.select("line", "run_id", "receipt_no")


def resume_billing_run(spark: SparkSession, folder: str) -> DataFrame:
    return resume_billing_run_to(spark, folder, scratch_root(spark, "resume_billing_run"))


# What the jobs above return, stated in SQL over the same tables; the tests
# run each job and its statement on one folder and compare the rows.

BILL_ALL_SQL = with_ctes(PENDING, DIRECTORY, CLASSIFIED, RANKED, NUMBERED) + (
    "SELECT line, recipient_key, CAST(type_rank AS INTEGER) AS type_rank, rank, receipt_no, period FROM numbered"
)

ARCHIVE_WRITE_SQL = with_ctes(PENDING, DIRECTORY, CLASSIFIED, RANKED, NUMBERED) + (
    "SELECT period, receipt_no, line, receipt_no || '.pdf' AS file_name FROM numbered"
)

LEDGER_WRITE_BACK_SQL = with_ctes(PENDING, DIRECTORY, CLASSIFIED, RANKED, NUMBERED) + """SELECT l.line, l.order_date,
  l.entry_type, l.client_type, l.recipient, l.contact, l.description, l.qty_a1, l.qty_a2, l.qty_a3,
  l.qty_sticker, l.qty_tshirt, l.total_text, coalesce(n.receipt_no, l.receipt_no) AS receipt_no, l.payment
FROM order_ledger l LEFT JOIN numbered n ON l.line = n.line"""

RESUME_BILLING_RUN_SQL = """SELECT r.line, r.run_id, r.receipt_no FROM run_assignments r
WHERE r.line IN (SELECT line FROM order_ledger WHERE coalesce(receipt_no, '') = '')"""

BILL_ASSOCIATION_SQL = f"""WITH rows AS (
  SELECT line FROM order_ledger
  WHERE lower(recipient) = 'pulsar' AND coalesce(receipt_no, '') = '' AND entry_type = 'Prestation' AND {QTY_OK}
), ranked AS (SELECT line, row_number() OVER (ORDER BY line) AS rank FROM rows),
hw AS (
  SELECT coalesce(max(CAST(regexp_extract(path, '-([0-9]+)\\.pdf$', 1) AS BIGINT)), 0) AS h
  FROM archive_files WHERE regexp_matches(path, '^factures/{ISSUE_PERIOD}/[^/]*-[0-9]+\\.pdf$')
),
used AS (SELECT DISTINCT receipt_no FROM order_ledger WHERE receipt_no IS NOT NULL),
cand AS (SELECT h + unnest(generate_series(1, (SELECT count(*) FROM rows) + (SELECT count(*) FROM used) + 1)) AS seq
         FROM hw),
free AS (SELECT printf('{ISSUE_PERIOD}-%04d', seq) AS receipt_no, row_number() OVER (ORDER BY seq) AS rank
         FROM cand WHERE printf('{ISSUE_PERIOD}-%04d', seq) NOT IN (SELECT receipt_no FROM used))
SELECT r.line, r.rank, f.receipt_no FROM ranked r JOIN free f ON r.rank = f.rank"""

OUTBOX_WRITE_SQL = with_ctes(PENDING, DIRECTORY, CLASSIFIED, RANKED, NUMBERED, ROUTING, BODIES) + f"""SELECT
  m.recipient_key, 'Facture(s) ' || {setting_sql('short_name')} AS subject,
  {setting_sql('sender_email')} AS sender, r."to" AS "to", m.body, a.attachments
FROM bodies m
JOIN routing r ON m.recipient_key IS NOT DISTINCT FROM r.recipient_key
JOIN (SELECT recipient_key, list(receipt_no || '.pdf' ORDER BY rank) AS attachments
      FROM numbered GROUP BY recipient_key) a ON m.recipient_key IS NOT DISTINCT FROM a.recipient_key"""

OUTBOX_ATTACHMENTS_SQL = with_ctes(PENDING, DIRECTORY, CLASSIFIED, RANKED, NUMBERED) + """SELECT recipient_key,
  rank - min(rank) OVER (PARTITION BY recipient_key) + 1 AS position, receipt_no || '.pdf' AS file_name
FROM numbered"""


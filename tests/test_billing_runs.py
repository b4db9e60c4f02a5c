"""Properties of whole billing runs on the smallest table folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from facturo.plans import billing
from facturo.plans.context import BillingContext
from facturo.settings import BillingRun
from facturo.sources import tables
from facturo.streaming.ledger_stream import StreamBiller
from tests.builders import service, write_folder

OTHER_TABLES = (
    tables.DIRECTORY_FILES, tables.ARCHIVE_FILES, tables.RUN_ASSIGNMENTS,
    tables.PRICE_CATALOG, tables.ISSUER_SETTINGS,
)


def folder_with_ledger(source: str, ledger_df) -> str:
    """A new table folder: ``ledger_df`` as the ledger, the other tables linked from ``source``."""
    folder = tempfile.mkdtemp(prefix="facturo-test-tables-")
    for name in OTHER_TABLES:
        os.symlink(tables.table_path(source, name), tables.table_path(folder, name))
    ledger_df.write.parquet(tables.table_path(folder, tables.ORDER_LEDGER))
    return folder


@pytest.fixture(scope="module")
def first_run(spark, small_folder):
    root = tempfile.mkdtemp(prefix="facturo-test-run-")
    assigned = billing.bill_all_to(spark, small_folder, root, run_id="1")
    return root, sorted((r["line"], r["receipt_no"]) for r in assigned.collect())


def test_numbers_are_new_and_unique(spark, small_folder, first_run):
    _, numbers = first_run
    issued = [no for _, no in numbers]
    assert issued and len(set(issued)) == len(issued)
    assert all(no.startswith("2026-07-") for no in issued)
    held = {r["receipt_no"] for r in BillingContext(spark, small_folder).ledger.select("receipt_no").collect()}
    assert not set(issued) & held


def test_billed_and_rejected_add_up_to_pending(spark, small_folder, first_run):
    root, numbers = first_run
    ctx = BillingContext(spark, small_folder)
    rejected = spark.read.parquet(os.path.join(root, "rejected")).where(F.col("run_id") == "1")
    billed = {line for line, _ in numbers}
    rejected_lines = {r["line"] for r in rejected.collect()}
    pending = {r["line"] for r in ctx.pending.select("line").collect()}
    assert billed.isdisjoint(rejected_lines)
    assert billed | rejected_lines == pending


def test_retry_reuses_committed_numbers(spark, small_folder, first_run):
    root, numbers = first_run
    marker = os.path.join(root, "runs", "1", "assignments", "_SUCCESS")
    before = os.path.getmtime(marker)
    again = billing.bill_all_to(spark, small_folder, root, run_id="1")
    assert sorted((r["line"], r["receipt_no"]) for r in again.collect()) == numbers
    assert os.path.getmtime(marker) == before


def test_snapshot_changes_only_receipt_numbers(spark, small_folder, first_run):
    root, numbers = first_run
    source = BillingContext(spark, small_folder).ledger
    snapshot = spark.read.parquet(os.path.join(root, "ledger", "run_id=1"))
    assert snapshot.count() == source.count()
    new = dict(numbers)
    cols = [c for c in source.columns if c != "receipt_no"]
    before = {r["line"]: r for r in source.collect()}
    for r in snapshot.collect():
        old = before[r["line"]]
        assert all(r[c] == old[c] for c in cols)
        assert r["receipt_no"] == new.get(r["line"], old["receipt_no"])


def test_second_run_bills_nothing(spark, small_folder, first_run):
    root, _ = first_run
    snapshot = spark.read.parquet(os.path.join(root, "ledger", "run_id=1")).drop("run_id")
    folder = folder_with_ledger(small_folder, snapshot)
    again = billing.bill_all_to(spark, folder, tempfile.mkdtemp(prefix="facturo-test-run-"), "2")
    assert again.count() == 0


def test_documents_of_other_periods_stay(spark, small_folder):
    root = tempfile.mkdtemp(prefix="facturo-test-run-")
    june = BillingRun(issue_date=dt.date(2026, 6, 10))
    billing.bill_all_to(spark, small_folder, root, run_id="june", run=june)
    billing.bill_all_to(spark, small_folder, root, run_id="july")
    docs = spark.read.parquet(os.path.join(root, "documents"))
    periods = {(r["period"], r["run_id"]) for r in docs.select("period", "run_id").distinct().collect()}
    assert periods == {("2026-06", "june"), ("2026-07", "july")}


def test_unknown_association_fails(spark, small_folder):
    with pytest.raises(ValueError, match="not in the directory"):
        billing.bill_association_to(spark, small_folder, tempfile.mkdtemp(prefix="facturo-test-run-"),
                                    "no such association", "1")


def test_stream_bills_each_line_once_across_restarts(spark, small_folder, first_run):
    _, numbers = first_run
    ledger = BillingContext(spark, small_folder).ledger
    folder = tempfile.mkdtemp(prefix="facturo-test-stream-")
    for name in OTHER_TABLES:
        os.symlink(tables.table_path(small_folder, name), tables.table_path(folder, name))
    target = tables.table_path(folder, tables.ORDER_LEDGER)
    # The ledger arrives as three files, oldest lines first.
    bounds = ledger.agg(F.min("line"), F.max("line")).first()
    step = (bounds[1] - bounds[0]) // 3 + 1
    for i in range(3):
        lo = bounds[0] + i * step
        part = ledger.where((F.col("line") >= lo) & (F.col("line") < lo + step))
        part.coalesce(1).write.mode("append").parquet(target)
    out = tempfile.mkdtemp(prefix="facturo-test-stream-out-")
    first = StreamBiller(spark, folder, out).run_available(max_files_per_trigger=1)
    got = sorted((r["line"], r["receipt_no"]) for r in first.collect())
    assert [line for line, _ in got] == [line for line, _ in numbers]
    issued = [no for _, no in got]
    assert len(set(issued)) == len(issued)
    again = StreamBiller(spark, folder, out).run_available(max_files_per_trigger=1)
    assert sorted((r["line"], r["receipt_no"]) for r in again.collect()) == got
    # Every numbered line has one invoice, and every batch's clients a message.
    docs = spark.read.parquet(os.path.join(out, "documents"))
    assert sorted((r["line"], r["receipt_no"]) for r in docs.select("line", "receipt_no").collect()) == got
    outbox = spark.read.parquet(os.path.join(out, "outbox"))
    files = spark.read.parquet(os.path.join(out, "outbox_attachments")).collect()
    assert sorted(f["file_name"] for f in files) == sorted(f"{no}.pdf" for _, no in got)
    assert outbox.select("run_id").distinct().count() == 3


def test_bill_association_sends_one_association_message(spark):
    # Made-up association whose first row was typed as an outside client, and
    # one paid row, which is billed too.
    rows = [
        service(3, client_type="Exté", recipient="PULSAR", contact="p@example.org", qty_a1="1",
                order_date="01/07/2026", description="Affiches", total_text="4,00€"),
        service(4, client_type="Asso", recipient="Pulsar", payment="Virement", qty_a2="2",
                order_date="02/07/2026", description="Flyers", total_text="4,00€"),
        service(5, client_type="Asso", recipient="Pulsar ", qty_a1="1"),
        service(6, client_type="Asso", recipient="pulsar", qty_a1="x"),
    ]
    directory = {"pulsar": {"official name": "Association Pulsar", "address": "2, rue Exemple",
                            "tresurer first name": "Noa", "tresurer mail": "noa@example.org"}}
    folder = write_folder(rows, ["factures/2026-07/2026-07-0001.pdf"], directory)
    root = tempfile.mkdtemp(prefix="facturo-test-run-")
    got = billing.bill_association_to(spark, folder, root, "Pulsar", "1").collect()
    assert sorted((r["line"], r["rank"], r["receipt_no"]) for r in got) == [
        (3, 1, "2026-07-0002"), (4, 2, "2026-07-0003")
    ]
    outbox = billing.read_outbox(spark, billing.RunOutput(root, "1")).collect()
    assert len(outbox) == 1
    message = outbox[0]
    assert message["to"] == "noa@example.org"
    assert message["attachments"] == ["2026-07-0002.pdf", "2026-07-0003.pdf"]
    assert message["body"].startswith(
        "Hello Noa,\n\n2 prestation(s) ont été réalisées par Atelier pour l'association PULSAR :\n"
        "- 01/07/2026 : Affiches, 4,00€\n- 02/07/2026 : Flyers, 4,00€\n\nTu trouveras "
    )
    docs = spark.read.parquet(os.path.join(root, "documents")).collect()
    assert {d["bill_to"] for d in docs} == {"Association Pulsar\n2, rue Exemple"}


def test_resume_writes_numbers_documents_and_messages(spark, small_folder):
    root = tempfile.mkdtemp(prefix="facturo-test-resume-")
    resumed = billing.resume_billing_run_to(spark, small_folder, root, run_id="r")
    numbers = {r["line"]: r["receipt_no"] for r in resumed.collect()}
    assert numbers
    snapshot = spark.read.parquet(os.path.join(root, "ledger", "run_id=r"))
    got = {r["line"]: r["receipt_no"] for r in snapshot.where(F.col("line").isin(list(numbers))).collect()}
    assert got == numbers
    docs = spark.read.parquet(os.path.join(root, "documents")).collect()
    assert sorted((d["line"], d["receipt_no"]) for d in docs) == sorted(numbers.items())
    stamps = spark.read.parquet(os.path.join(root, "runs", "r", "assignments")).collect()
    months = {a["line"]: a["assigned_at"].strftime("%Y-%m") for a in stamps}
    assert {d["line"]: d["period"] for d in docs} == months
    files = spark.read.parquet(os.path.join(root, "outbox_attachments")).collect()
    assert sorted(f["file_name"] for f in files) == sorted(f"{no}.pdf" for no in numbers.values())
    outbox = billing.read_outbox(spark, billing.RunOutput(root, "r")).collect()
    assert sorted(a for m in outbox for a in m["attachments"]) == sorted(f"{no}.pdf" for no in numbers.values())


def test_snapshot_never_overwrites_the_ledger_being_read(spark, small_folder):
    root = tempfile.mkdtemp(prefix="facturo-test-run-")
    folder = os.path.join(root, "ledger", "tables")
    os.makedirs(folder)
    for name in OTHER_TABLES:
        os.symlink(tables.table_path(small_folder, name), tables.table_path(folder, name))
    ledger = BillingContext(spark, small_folder).ledger
    ledger.write.parquet(tables.table_path(folder, tables.ORDER_LEDGER))
    with pytest.raises(ValueError, match="must not be written over the ledger being read"):
        billing.bill_all_to(spark, folder, root, "1", outputs=(billing.LEDGER,))
    assert spark.read.parquet(tables.table_path(folder, tables.ORDER_LEDGER)).count() == ledger.count()


DIRECTORY = {"club": {"official name": "Club Exemple", "address": "1, rue Exemple",
                      "tresurer first name": "Noa", "tresurer mail": "noa@example.org"}}


def test_next_run_bills_the_new_orders(spark):
    rows = [service(1, client_type="Asso", recipient="club", qty_a1="1")]
    root = tempfile.mkdtemp(prefix="facturo-test-run-")
    first = billing.bill_all_to(spark, write_folder(rows, [], DIRECTORY), root, "1").collect()
    rows = [rows[0] | {"receipt_no": first[0]["receipt_no"]}, service(2, client_type="Asso", recipient="club")]
    second = billing.bill_all_to(spark, write_folder(rows, [], DIRECTORY), root, "2").collect()
    assert [(r["line"], r["receipt_no"]) for r in first + second] == [(1, "2026-07-0001"), (2, "2026-07-0002")]
    with pytest.raises(ValueError, match="another period"):
        billing.bill_all_to(spark, write_folder(rows, [], DIRECTORY), root, "2", BillingRun(issue_date=dt.date(2026, 8, 3)))


def test_repeated_directory_key_stops_the_run(spark):
    folder = write_folder([service(1, client_type="Asso", recipient="club")], [], DIRECTORY)
    files = spark.read.parquet(tables.table_path(folder, tables.DIRECTORY_FILES))
    twice = tempfile.mkdtemp(prefix="facturo-test-tables-")
    for name in (tables.ORDER_LEDGER, tables.ARCHIVE_FILES, tables.PRICE_CATALOG, tables.ISSUER_SETTINGS):
        os.symlink(tables.table_path(folder, name), tables.table_path(twice, name))
    files.union(files).write.parquet(tables.table_path(twice, tables.DIRECTORY_FILES))
    root = tempfile.mkdtemp(prefix="facturo-test-run-")
    with pytest.raises(ValueError, match="repeats keys"):
        billing.bill_all_to(spark, twice, root, "1")
    assert not os.path.exists(os.path.join(root, "runs"))


def test_messages_rebuilt_from_their_parts(spark):
    rows = [
        service(1, client_type="Inté", recipient="Sam", contact="sam@example.org", order_date="01/07/2026",
                description="Flyers", total_text="2,00€", qty_a2="1"),
        service(2, client_type="Exté", recipient="Max", contact="max@example.org", description=None, total_text="1,00€"),
        service(3, client_type="Inté", recipient="sam", contact="sam@example.org", description="Encore", total_text=None),
    ]
    root = tempfile.mkdtemp(prefix="facturo-test-run-")
    billing.bill_all_to(spark, write_folder(rows, [], DIRECTORY), root, "1")
    got = {r["recipient_key"]: r for r in billing.read_outbox(spark, billing.RunOutput(root, "1")).collect()}
    assert got["sam"]["body"].startswith(
        "Hello,\n\n2 prestation(s) ont été réalisées par Atelier pour toi :\n"
        "- 01/07/2026 : Flyers, 2,00€\n-  : Encore, \n\nTu trouveras en pièces jointes"
    )
    assert got["sam"]["attachments"] == ["2026-07-0001.pdf", "2026-07-0002.pdf"]
    assert got["max"]["body"].startswith(
        "Bonjour,\n\n1 prestation(s) ont été réalisées par L'Atelier d'impression pour Max :\n-  : , 1,00€\n\nVous trouverez "
    )


def test_stream_restarts_after_a_stopped_first_batch(spark):
    # The association order has no recipient, so its client key is null in the outside order too.
    rows = [
        service(1, client_type="Exté", recipient=None, contact="max@example.org", total_text="1,00€"),
        service(2, client_type="Asso", recipient="club", qty_a1="1"),
        service(3, client_type="Note", receipt_no="2026-07-0001"),
    ]
    folder, out = write_folder(rows, [], DIRECTORY), tempfile.mkdtemp(prefix="facturo-test-stream-")
    # What a first batch leaves that stopped while writing its numbers.
    os.makedirs(os.path.join(out, "assignments", "batch_id=0", "_temporary", "0"))
    got = StreamBiller(spark, folder, out).run_available().collect()
    assert sorted((r["line"], r["receipt_no"]) for r in got) == [(1, "2026-07-0003"), (2, "2026-07-0002")]
    message = {r["recipient_key"]: r for r in billing.read_outbox(spark, billing.RunOutput(out, "0")).collect()}[None]
    assert message["to"] == "max@example.org" and message["body"].startswith("Bonjour,\n\n1 prestation(s)")


def test_invoice_text(spark):
    rows = [service(7, client_type="Asso", recipient="club", qty_a1="2", total_text=None)]
    got = billing.invoice_texts(spark, write_folder(rows, [], DIRECTORY)).collect()
    assert [(r["line"], r["receipt_no"]) for r in got] == [(7, "2026-07-0001")]
    assert got[0]["invoice_text"].split("\n") == [
        "FACTURE", "Atelier d'impression", "1, rue Exemple", "Facturé à", "Club Exemple", "1, rue Exemple", "Détails",
        "Numéro de facture ...............2026-07-0001", "Date de la facture ................6 juil. 2026",
        "Mode de règlement .............Virement", "Date d'échéance .................20 juil. 2026", "Responsables",
        "Dom Exemple en qualité de Trésorier de Atelier d'impression", "Alex Exemple en qualité de Trésorier de Atelier", "",
        "Qté\tDésignation\tPrix unitaire\tTVA\tTot. ligne", "2\tA1\t4,00€ HT\tNon applicable\t8,00€ TTC",
        "\t\t\t\t", "\t\t\t\t", "\t\t\tNet à payer\t", "", "", "Établir tous les chèques à l'ordre de Atelier", "",
        "Domiciliation bancaire pour les règlements par virement : 000", "", "IBAN : FR00 0000", "BIC : EXAMPLEX",
    ]

"""Corrections of a small made-up ledger, and the logs they leave."""

from __future__ import annotations

import pytest

from facturo.operators import corrections as operators
from facturo.operators import reports
from facturo.plans import corrections
from facturo.schema import VALUE_COLUMNS
from tests.builders import ledger, service, write_folder

ROWS = [
    service(3, client_type="inté ", recipient="Sam", payment="virement"),
    service(4, client_type="Inté", recipient="Sam", payment="Virement"),  # as line 3 once corrected
    service(5, client_type="Assos", recipient="Max", payment=None),
    service(6, client_type="Assos", recipient="Max", payment=""),
    service(7, recipient="Sam", receipt_no="2026-07-0001"),
    service(8, recipient="Max", receipt_no="2026-07-0001"),
    service(9, recipient="Max", receipt_no="2026-07-0001"),  # typed twice
    service(10, recipient="Ida", receipt_no="2026-07-0001"),
    service(11, recipient="Ida", receipt_no="2026-07-0004"),
]


@pytest.fixture(scope="module")
def folder():
    folder = write_folder(ROWS, ["factures/2026-07/2026-07-0002.pdf"], {})
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_clean_ledger_and_its_logs(spark, folder, out_root):
    cleaned = corrections.clean_ledger_to(spark, folder, out_root, "1")
    assert sorted(r.line for r in cleaned.collect()) == [3, 5, 6, 7, 8, 10, 11]
    assert rows(cleaned.where("line = 3").select("client_type", "payment")) == [("Inté", "Virement")]
    log = {name: spark.read.parquet(f"{out_root}/corrections/1/{name}") for name in ("corrected_cells", "removed_lines", "unclear_cells")}
    assert rows(log["corrected_cells"]) == [(3, "client_type", "inté ", "Inté"), (3, "payment", "virement", "Virement")]
    assert rows(log["removed_lines"]) == [(4, 3), (9, 8)]
    assert rows(log["unclear_cells"]) == [(5, "client_type", "Assos"), (6, "client_type", "Assos")]


def test_cleaning_a_clean_ledger_changes_nothing(spark, folder, out_root):
    once = corrections.clean_ledger_to(spark, folder, out_root, "1")
    once.write.parquet(f"{out_root}/again/order_ledger.parquet")
    assert rows(corrections.clean_ledger_to(spark, f"{out_root}/again", f"{out_root}/second", "1").select(once.columns)) == rows(once)


def test_only_rows_in_doubt_are_compared(spark, folder, out_root, monkeypatch):
    compared = []
    for module, step in ((reports, "double_entries"), (operators, "without_double_entries")):
        def watched(ledger, original=getattr(module, step)):
            compared.append(sorted(r.line for r in ledger.collect()))
            return original(ledger)
        monkeypatch.setattr(module, step, watched)
    corrections.clean_ledger_to(spark, folder, out_root, "1")
    assert compared == [[3, 4, 5, 6, 8, 9]] * 2


def test_cleaning_odd_rows(spark, out_root):
    """Line numbers that come twice, null beside blank cells, and rows without any value."""
    odd = [
        service(1, recipient="Sam"), service(1, recipient="Sam"), service(1, recipient="Max"),
        service(2, recipient=None, contact="a"), service(3, recipient="a", contact=None), service(4, recipient="", contact="a"),
        service(5, recipient=None, contact="a"), service(6, recipient="Sam", payment=None), service(7, recipient="Sam"),
        service(7, recipient="Ida"), {"line": 8, **dict.fromkeys(VALUE_COLUMNS)}, {"line": 9, **dict.fromkeys(VALUE_COLUMNS)},
    ]
    cleaned = corrections.clean_ledger_to(spark, write_folder(odd, [], {}), out_root, "odd")
    assert rows(cleaned.select("line", "recipient", "contact", "payment")) == sorted([
        (1, "Sam", "", ""), (1, "Max", "", ""), (2, None, "a", ""), (3, "a", None, ""), (4, "", "a", ""),
        (6, "Sam", "", None), (7, "Ida", "", ""), (8, None, None, None),
    ], key=repr)
    assert rows(spark.read.parquet(f"{out_root}/corrections/odd/removed_lines")) == [(5, 2), (7, 1), (9, 8)]


def test_repeated_numbers_are_replaced(spark, folder, out_root):
    assigned = spark.createDataFrame([(1, 99, "2026-07-0003", None)], "run_id long, line long, receipt_no string, assigned_at timestamp_ntz")
    assigned.write.mode("overwrite").parquet(f"{folder}/run_assignments.parquet")
    for _ in range(2):  # the second run finds the first one's numbers
        changed = corrections.renumber_repeated_invoices_to(spark, folder, out_root, "1")
        assert rows(changed) == [
            (10, "2026-07-0001", "2026-07-0006"), (8, "2026-07-0001", "2026-07-0005"), (9, "2026-07-0001", "2026-07-0005"),
        ]
    ledger = spark.read.parquet(f"{out_root}/ledger/run_id=1")
    assert {r.line: r.receipt_no for r in ledger.collect() if r.receipt_no} == {
        7: "2026-07-0001", 8: "2026-07-0005", 9: "2026-07-0005", 10: "2026-07-0006", 11: "2026-07-0004",
    }


def test_null_and_blank_cells_make_different_invoices(spark):
    cells = [(None, ""), ("", None), ("", ""), ("", ""), ("1:", "-"), ("1:-", "")]
    lines = ledger(spark, [service(i, receipt_no="7", contact=a, description=b) for i, (a, b) in enumerate(cells)])
    assert rows(operators.invoices_to_renumber(lines)) == [(1, "7", 1), (2, "7", 2), (3, "7", 2), (4, "7", 4), (5, "7", 5)]


def test_repeated_numbers_are_found_without_moving_whole_rows(spark, monkeypatch, capsys):
    """Also where the repeated numbers are too many to broadcast."""
    for step in ("saved", "broadcast_if_small"):
        monkeypatch.setattr(operators, step, lambda df: df, raising=False)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        operators.invoices_to_renumber(ledger(spark, ROWS)).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    moved = [step for step in capsys.readouterr().out.split("\n\n") if ") Exchange" in step]
    assert moved and not [step for step in moved if "description#" in step]

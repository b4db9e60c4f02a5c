"""Raw sheet grids to ledger rows, on small grids built here."""

from __future__ import annotations

from facturo.schema import HEADER_NAMES
from facturo.sources import grid

# Sheet 1: headers reordered (Date and Type swapped) with an extra column.
HEADER_1 = ["Type", "Date"] + list(HEADER_NAMES[2:]) + ["Notes"]
# Sheet 2: the payment header is missing.
HEADER_2 = list(HEADER_NAMES[:-1])


def sample(spark):
    rows = [
        (1, 1, ["Ledger 2024"]),
        (1, 2, HEADER_1),
        (1, 3, ["", "01/02/2024", "Asso", "Club"]),
        (1, 4, ["Prestation", "02/02/2024", "Inté", "Sam", "sam@example.org", 'Line one\n"two"']),
        (1, 5, []),
        (1, 6, ["Commande", "03/02/2024"]),
        (2, 1, ["Old"]),
        (2, 2, HEADER_2),
        (2, 3, ["01/01/2020", "Prestation"]),
    ]
    return spark.createDataFrame(rows, "sheet_id long, line long, cells array<string>")


def test_header_positions(spark):
    got = {(r["sheet_id"], r["header"]): (r["position"], r["ok"]) for r in grid.header_positions(sample(spark)).collect()}
    assert got[(1, "Date")] == (1, True)
    assert got[(1, "Type")] == (0, True)
    assert got[(2, "Encaissement")] == (None, False)
    assert got[(2, "Date")] == (0, False)


def test_ledger_rows_by_header_name(spark):
    rows = {(r["sheet_id"], r["line"]): r for r in grid.ledger_rows(sample(spark)).collect()}
    assert set(rows) == {(1, 3), (1, 4), (1, 5), (1, 6)}
    assert rows[(1, 3)]["entry_type"] == "" and rows[(1, 3)]["order_date"] == "01/02/2024"
    assert rows[(1, 4)]["description"] == 'Line one\n"two"'
    assert rows[(1, 5)]["payment"] == ""
    rejected = [(r["sheet_id"], r["missing_header"]) for r in grid.rejected_sheets(sample(spark)).collect()]
    assert rejected == [(2, "Encaissement")]


def test_pad_and_trim(spark):
    padded = {(r["sheet_id"], r["line"]): r["cells"] for r in grid.pad_ragged_rows(sample(spark)).collect()}
    assert len(padded[(1, 5)]) == len(HEADER_1) and set(padded[(1, 5)]) == {""}
    assert padded[(1, 4)][:6] == ["Prestation", "02/02/2024", "Inté", "Sam", "sam@example.org", 'Line one\n"two"']
    kept = sorted((r["sheet_id"], r["line"]) for r in grid.trim_at_first_blank(sample(spark)).collect())
    # Row 3 stays although its first cell is blank; row 5 is the first later blank.
    assert kept == [(1, 3), (1, 4), (2, 3)]


def test_copied_rows_do_not_multiply_a_sheet(spark):
    rows = [(1, 2, HEADER_1), (1, 2, HEADER_1), (1, 3, ["Prestation", "01/02/2024"]),
            (1, 3, ["Prestation", "01/02/2024"]), (1, 4, ["Commande"])]
    grid_df = spark.createDataFrame(rows, "sheet_id long, line long, cells array<string>")
    lines = sorted(r["line"] for r in grid.ledger_rows(grid_df).collect())
    assert lines == [3, 3, 4]
    assert sorted(r["line"] for r in grid.pad_ragged_rows(grid_df).collect()) == [3, 3, 4]
    assert grid.header_positions(grid_df).count() == 14

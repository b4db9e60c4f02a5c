"""Raw files read back into the billing tables' shapes."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from facturo.sources import files
from facturo.sources.directory import parse_directory
from facturo.schema import HEADER_NAMES


def write_csv(path: str, rows: list[list[str]]) -> None:
    def cell(v: str) -> str:
        return '"' + v.replace('"', '""') + '"' if any(ch in v for ch in ',"\n') else v

    with open(path, "w", encoding="utf-8", newline="") as f:
        for r in rows:
            f.write(",".join(cell(v) for v in r) + "\n")


def test_sheet_exports_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="facturo-test-csv-")
    # Made-up sheet rows: a title, the header, a quoted cell with a newline and
    # quotes, a short row, an empty row written as separators, a row with
    # blank column A.
    sheet_a = [
        ["Ledger 2024"],
        list(HEADER_NAMES),
        ["01/02/2024", "Prestation", "Inté", "Sam", "sam@example.org", 'Two\nlines, "quoted"', "1"],
        ["02/02/2024", "Commande"],
        [""] * 5,
        ["", "Prestation", "Asso", "Club"],
    ]
    sheet_b = [["Old"], list(HEADER_NAMES)] + [[f"{d:02d}/01/2020", "Prestation"] for d in range(1, 30)]
    write_csv(os.path.join(folder, "a.csv"), sheet_a)
    write_csv(os.path.join(folder, "b.csv"), sheet_b)
    grid = files.read_sheet_exports(spark, folder)
    got = {}
    for r in grid.collect():
        got.setdefault(r["sheet_id"], {})[r["line"]] = list(r["cells"])
    assert len(got) == 2
    by_title = {rows[1][0]: rows for rows in got.values()}
    a = by_title["Ledger 2024"]
    assert a == {i + 1: [v for v in row] if any(row) else [] for i, row in enumerate(sheet_a)}
    b = by_title["Old"]
    assert sorted(b) == list(range(1, len(sheet_b) + 1))
    assert b[31] == ["29/01/2020", "Prestation"]


def test_directory_files_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="facturo-test-dir-")
    # Made-up associations.
    body = {"club": {"official name": "Club Exemple", "address": "2, rue Exemple\nParis",
                     "tresurer first name": "Camille", "tresurer mail": "camille@example.org"},
            "Caps": {"address": "3, rue Exemple", "extra": "x"}}
    with open(os.path.join(folder, "associations_addresses.json"), "w", encoding="utf-8") as f:
        json.dump(body, f, ensure_ascii=False, indent=2)
    raw = files.read_directory_files(spark, folder)
    assert [r["file_name"] for r in raw.collect()] == ["associations_addresses.json"]
    parsed = {r["org_key"]: r.asDict() for r in parse_directory(raw).collect()}
    assert parsed["club"]["address"] == "2, rue Exemple\nParis"
    assert parsed["Caps"]["official_name"] is None and parsed["Caps"]["address"] == "3, rue Exemple"


def test_archive_listing(spark):
    parent = tempfile.mkdtemp(prefix="facturo-test-archive-")
    names = ["2024-03/2024-03-0001.pdf", "2024-03/2024-03-0001.docx", "2024-04/2024-04-0002.pdf"]
    for n in names:
        os.makedirs(os.path.join(parent, "factures", os.path.dirname(n)), exist_ok=True)
        with open(os.path.join(parent, "factures", n), "wb") as f:
            f.write(b"%PDF-1.4 made up for the test")
    listing = files.list_archive(spark, os.path.join(parent, "factures"))
    got = sorted((r["path"], r["length"]) for r in listing.collect())
    assert got == sorted((f"factures/{n}", 29) for n in names)


def test_ledger_from_exports(spark):
    from facturo.plans import ingest

    folder = tempfile.mkdtemp(prefix="facturo-test-csv-")
    header = ["Notes"] + list(HEADER_NAMES)
    # A made-up sheet whose header starts with an extra column.
    write_csv(os.path.join(folder, "s.csv"), [["T"], header, ["x", "01/02/2024", "Prestation", "Asso", "Club"]])
    out = tempfile.mkdtemp(prefix="facturo-test-out-")
    rows = ingest.ledger_from_exports_to(spark, folder, out).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["line"], r["order_date"], r["entry_type"], r["recipient"], r["payment"]) == (
        3, "01/02/2024", "Prestation", "Club", ""
    )


def test_wide_sheets_keep_every_cell(spark):
    folder = tempfile.mkdtemp(prefix="facturo-test-csv-")
    rows = [["title"], [f"c{i}" for i in range(25)], ["a,b\n,,,,", *map(str, range(39)), "last"]]
    write_csv(os.path.join(folder, "wide.csv"), rows)
    got = {r["line"]: list(r["cells"]) for r in files.read_sheet_exports(spark, folder).collect()}
    assert got == {i + 1: row for i, row in enumerate(rows)}


def test_damaged_directory_files(spark):
    def parsed(body):
        rows = spark.createDataFrame([(1, "directory.json", body)], "file_id long, file_name string, body string")
        return {r["org_key"]: r["official_name"] for r in parse_directory(rows).collect()}

    assert parsed('{"a": {"official name": "A"}, "b": "text", "c": {"official name": "C"}}') == {"a": "A", "b": None, "c": "C"}
    for body in ('{"a": {"official name": "A"', "nothing"):
        with pytest.raises(Exception, match="not a JSON object: directory.json"):
            parsed(body)

"""Quantities, line totals and money text on small tables built here."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from facturo.functions.money import format_money, including_tax
from facturo.operators import pricing
from facturo.sources.catalog import read_catalog
from tests.builders import catalog_frame, ledger, service


def priced(spark, **cells):
    catalog = read_catalog(catalog_frame(spark))
    df = ledger(spark, [service(3, **cells)])
    return pricing.with_items(df, catalog).select(
        F.transform("items", lambda x: F.struct(x["item_pos"], x["quantity"], including_tax(x["line_total"])))
        .alias("items")
    ).collect()


def test_line_totals_are_exact(spark):
    def one(**cells):
        rows = priced(spark, **cells)
        assert len(rows) == 1 and len(rows[0]["items"]) == 1
        return rows[0]["items"][0][2]

    assert one(qty_a1="2") == "8,00€ TTC"
    assert one(qty_sticker="3") == "0,45€ TTC"
    assert one(qty_tshirt="250") == "1500,00€ TTC"
    assert one(qty_a3="0") == "0,00€ TTC"
    assert one(qty_a2="-1") == "-2,00€ TTC"
    assert one(qty_a1=" 3") == "12,00€ TTC"
    assert one(qty_a1="+2") == "8,00€ TTC"
    assert one(qty_a1="00") == "0,00€ TTC"


def test_blank_cells_give_no_item(spark):
    rows = priced(spark, qty_a1="", qty_a2=None)
    assert rows[0]["items"] == []


def test_invalid_quantity_rejects_the_order(spark):
    for bad in ("1.5", "deux", "1_0", "10,5", "--1", "1 2"):
        assert priced(spark, qty_a2="1", qty_a1=bad) == [], bad


def test_an_absurd_quantity_is_reported_with_its_line(spark):
    with pytest.raises(Exception, match="amount too large for an invoice, line 3: "):
        priced(spark, qty_a1="9" * 17)


def test_items_follow_catalog_order(spark):
    rows = priced(spark, qty_tshirt="1", qty_a1="1", qty_sticker="2")
    assert [i[0] for i in rows[0]["items"]] == [0, 3, 4]


def test_money_text(spark):
    values = [Decimal("4"), Decimal("0.45"), Decimal("-2"), Decimal("1234567.5"), Decimal("0")]
    df = spark.createDataFrame([(v,) for v in values], "x decimal(18,2)")
    got = [r[0] for r in df.select(format_money("x")).collect()]
    assert got == ["4,00€", "0,45€", "-2,00€", "1234567,50€", "0,00€"]


def test_total_mismatches(spark):
    catalog = read_catalog(catalog_frame(spark))
    rows = [
        service(3, qty_a1="2", total_text="8,00€"),
        service(4, qty_a1="2", total_text="8,00 €"),
        service(5, qty_a1="2", total_text=""),
        service(6, total_text="0,00€"),
        service(7, qty_a1="x", total_text="1€"),
        {"line": 8, "entry_type": "Commande", "qty_a1": "1", "total_text": "0€"},
    ]
    got = pricing.total_mismatches(ledger(spark, rows), catalog).collect()
    assert sorted((r["line"], r["computed_text"]) for r in got) == [(4, "8,00€"), (5, "8,00€")]

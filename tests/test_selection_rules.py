"""Which rows are pending, billable or rejected, on small tables built here."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from facturo.functions.text import valid_email_a, valid_email_b
from facturo.operators import selection
from tests.builders import directory_files, entry, ledger, service
from facturo.sources.directory import parse_directory


def lines(df) -> list[int]:
    return sorted(r["line"] for r in df.select("line").collect())


def test_pending_orders_both_meanings(spark):
    rows = [service(20 + i, payment=p) for i, p in enumerate(["", None, "En attente", "Non Payé", "Chèque", "Lydia Pro"])]
    rows += [service(30, receipt_no="2025-11-0042"), service(31, receipt_no=None), {"line": 32, "entry_type": "Note de frais"}]
    df = ledger(spark, rows)
    assert lines(selection.pending_orders(df)) == [20, 21, 22, 23, 31]
    assert lines(selection.pending_orders_strict(df)) == [20, 21, 31]


def test_values_compare_exactly(spark):
    rows = [
        service(3, entry_type="prestation"),
        service(4, entry_type="Prestation "),
        service(5, payment="virement"),
        service(6, payment="Virement "),
        service(7, receipt_no=" "),
    ]
    df = ledger(spark, rows)
    # Variants of the service type never count; variants of a paid method are unpaid;
    # a single space is a receipt number.
    assert lines(selection.pending_orders(df)) == [5, 6]


def test_filter_client_type_is_exact(spark):
    # The last cell spells its accent as a separate character.
    typed = ["Inté", "Asso", "Exté", "Inté", "asso", "Exté ", unicodedata.normalize("NFD", "Exté")]
    df = ledger(spark, [{"line": i, "client_type": t, "recipient": "Club Exemple"} for i, t in enumerate(typed)])
    assert [lines(selection.filter_client_type(df, t)) for t in ("Asso", "Inté", "Exté")] == [[1], [0, 3], [2]]


def test_email_patterns(spark):
    # Made-up addresses, including deliberately malformed ones.
    cases = {
        "a.b+c@example.org": (True, True),
        "a@mail.example.org": (True, True),
        "a@example.c0m": (True, False),
        "a@my_host.example": (False, True),
        "a@example.": (False, True),
        "a@example": (False, False),
        "é@example.org": (False, False),
        " a@example.org": (False, False),
        "": (False, False),
        None: (False, False),
        "a@example.org\n": (False, False),
    }
    df = spark.createDataFrame([(k,) for k in cases], "contact string")
    got = {
        r["contact"]: (r["a"], r["b"])
        for r in df.select("contact", valid_email_a().alias("a"), valid_email_b().alias("b")).collect()
    }
    assert got == cases


def test_classification_reasons(spark):
    # Made-up clients and addresses.
    directory = parse_directory(directory_files(spark, {"club": entry("Club Exemple", "Camille", "c@example.org"),
                                                        "Caps": entry("Caps", "Dom", "d@example.org")}))
    rows = [
        service(3, client_type="Asso", recipient="CLUB"),
        service(4, client_type="Asso", recipient="Caps"),
        service(5, client_type="asso", recipient="club"),
        service(6, client_type="Inté", recipient="Sam", contact="sam@example.org"),
        service(7, client_type="Inté", recipient="Sam", contact="sans adresse"),
        service(8, client_type="Exté", recipient="Shop", contact="shop@example.org", qty_a1="deux"),
        service(9, client_type="", recipient="Nobody", contact="n@example.org"),
        service(10, client_type="Inte", recipient="Lou", contact="lou@example.org"),
    ]
    classified = selection.classify_pending(selection.pending_orders(ledger(spark, rows)), directory)
    got = {r["line"]: (r["type_rank"], r["reason"]) for r in classified.collect()}
    assert got == {
        3: (0, None),
        4: (None, "unknown_association"),
        5: (None, "other_client_type"),
        6: (1, None),
        7: (None, "invalid_contact"),
        8: (2, "bad_quantity"),
        9: (None, "other_client_type"),
        10: (None, "other_client_type"),
    }
    assert lines(selection.billed_orders(classified)) == [3, 6]
    assert lines(selection.billable_orders(classified)) == [3, 6, 8]


def test_lines_without_receipt_stops_at_last_dated_line(spark):
    rows = [
        {"line": 3, "order_date": "01/02/2024"},
        {"line": 4, "order_date": "02/02/2024", "receipt_no": "2024-02-0001"},
        {"line": 5, "order_date": "03/02/2024"},
        {"line": 6, "order_date": ""},
    ]
    df = ledger(spark, rows)
    assert selection.last_order_line(df).first()["last_line"] == 5
    assert lines(selection.lines_without_receipt(df)) == [3, 5]
    empty = ledger(spark, [{"line": 3, "order_date": None}])
    assert selection.last_order_line(empty).first()["last_line"] == 2
    assert selection.lines_without_receipt(empty).count() == 0


def test_recipient_filters(spark):
    rows = [
        {"line": 3, "recipient": "Pulsar", "client_type": "Asso"},
        {"line": 4, "recipient": "PULSAR", "client_type": "Exté"},
        {"line": 5, "recipient": "Pulsar ", "client_type": "Asso"},
        {"line": 6, "recipient": None},
        {"line": 7, "recipient": "Camille Martinel", "client_type": "Inté"},
        {"line": 8, "recipient": "camille martinel", "client_type": "Inté"},
    ]
    df = ledger(spark, rows)
    assert lines(selection.filter_recipient(df, "pulsar")) == [3, 4]
    got = selection.individual_lines(df, "Camille Martinel").collect()
    assert [(r["line"], r["position"]) for r in got] == [(7, 4)]
    assert lines(df.where(F.lower("recipient") == "pulsar ")) == [5]

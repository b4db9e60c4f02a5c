"""Reports with expected rows written by hand, on one small made-up ledger."""

from __future__ import annotations

from decimal import Decimal

import pytest

from facturo.plans import receivables, reports, selection
from tests.builders import service, write_folder

DIRECTORY = {"club": {"official name": "Club"}, "Chorale ": {"official name": "Chorale"}, "clubs": {}}

ROWS = [
    service(1, client_type="Asso", recipient="Club", receipt_no="2026-05-0001", payment="Virement", qty_a1="2", total_text="8,00 €"),
    service(2, client_type="Asso", recipient="club", receipt_no="2026-06-0002", payment="virement", qty_a1=" 1", total_text="4.00"),
    service(3, client_type="Asso", recipient="club", receipt_no="2026-06-0002", payment="virement", qty_a1=" 1", total_text="4.00"),
    service(4, client_type="Inté", recipient="Sam", receipt_no="2026-13-1", payment=None, qty_a1="3\n", qty_sticker="1", total_text="gratuit"),
    service(5, client_type="Inté", recipient="Sam", contact="sam@example.org", qty_tshirt="1"),
    service(6, client_type="Inté", recipient="Sam", contact="sam@example.org", qty_sticker="3"),
    service(7, client_type="asso ", recipient="Max", payment="Non Payé"),
    service(8, client_type="Asso", recipient="Chorrale"),
    service(9, client_type="Asso", recipient="chorrale", entry_type="Prestation"),
    service(10, client_type="Asso", recipient=" "),
    service(11, client_type="Assos", recipient="Max", entry_type="COMMANDE", payment="Cheque"),
]


@pytest.fixture(scope="module")
def folder():
    return write_folder(ROWS, ["factures/2026-06/2026-06-0002.pdf", "factures/2026-06/x-7.pdf", "factures/2026-06/8.PDF"], DIRECTORY)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_unpaid_invoices(spark, folder):
    assert rows(receivables.unpaid_invoices(spark, folder)) == [
        (2, "2026-06-0002", "2026-06", "club", "", "4.00", "virement"),
        (3, "2026-06-0002", "2026-06", "club", "", "4.00", "virement"),
        (4, "2026-13-1", None, "Sam", "", "gratuit", None),
    ]


def test_client_balances(spark, folder):
    zero = Decimal("0.00")
    assert rows(receivables.client_balances(spark, folder)) == [
        ("club", 2, 0, Decimal("12.00"), Decimal("8.00"), Decimal("4.00"), "2026-06"),
        ("sam", 1, 1, zero, zero, zero, None),
    ]


def test_sales_by_month(spark, folder):
    assert rows(receivables.sales_by_month(spark, folder)) == [
        ("2026-05", "Asso", 0, "A1", 1, Decimal(2), Decimal("8.00")),
        ("2026-06", "Asso", 0, "A1", 1, Decimal(1), Decimal("4.00")),
    ]


def test_unrecognised_values(spark, folder):
    assert rows(selection.unrecognised_values(spark, folder)) == sorted([
        (2, "payment", "virement", "Virement"), (3, "payment", "virement", "Virement"),
        (7, "client_type", "asso ", "Asso"), (11, "client_type", "Assos", None),
        (11, "entry_type", "COMMANDE", "Commande"), (11, "payment", "Cheque", "Chèque"),
    ], key=repr)


def test_association_suggestions(spark, folder):
    assert rows(selection.association_suggestions(spark, folder)) == [("chorrale", 2, "Chorale ", 1)]


def test_backlog_reports(spark, folder):
    assert rows(reports.backlog_counts(spark, folder)) == [(5, 3, 2)]
    per_recipient = reports.orders_per_recipient(spark, folder).collect()
    assert sum(r["n_orders"] for r in per_recipient if r["recipient"] == "Sam") == 2


def test_number_reports(spark, folder):
    assert rows(reports.used_receipt_numbers(spark, folder)) == [("2026-05-0001",), ("2026-06-0002",), ("2026-13-1",)]
    assert [r["receipt_no"] for r in reports.duplicate_receipt_numbers(spark, folder).collect()] == ["2026-06-0002"]
    assert [r["high_water"] for r in reports.archive_high_water(spark, folder).collect()] == [7]


def test_quantities_allow_outer_spaces_only(spark, folder):
    found = {r["line"] for r in reports.order_details(spark, folder).collect()}
    assert 2 in found and 4 not in found


def test_amounts_too_large_fail_instead_of_vanishing(spark):
    rows = [service(1, recipient="Max", qty_a1="9000000000000000000"), service(2, recipient="Max", qty_a1="1")]
    with pytest.raises(Exception, match="amount too large"):
        reports.pending_amount_by_recipient(spark, write_folder(rows, [], {})).collect()

"""Ledger checks on small tables built here."""

from __future__ import annotations

from facturo.operators import reports
from tests.builders import ledger, service


def test_double_entries(spark):
    # Made-up orders: a group of three copies, a pair that is equal only
    # because nulls match nulls, and a near copy that differs by a trailing space.
    rows = [
        service(3, recipient="Club", qty_a1="2", description="Affiches"),
        service(4, recipient="Sam", contact=None, payment=None),
        service(5, recipient="Club", qty_a1="2", description="Affiches"),
        service(6, recipient="Sam", contact=None, payment=None),
        service(7, recipient="Club ", qty_a1="2", description="Affiches"),
        service(9, recipient="Club", qty_a1="2", description="Affiches"),
        service(10, recipient="Lou"),
    ]
    got = sorted(tuple(r) for r in reports.double_entries(ledger(spark, rows)).collect())
    assert got == [(5, 3, 3), (6, 4, 2), (9, 3, 3)]

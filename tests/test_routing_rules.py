"""Processing order, routing and per-client lists on small tables built here."""

from __future__ import annotations

import random

from facturo.operators import messages, recipients, selection
from facturo.sources.directory import parse_directory
from tests.builders import directory_files, entry, ledger, service


def billed(spark):
    # Made-up clients and addresses.
    directory = parse_directory(directory_files(spark, {"club": entry("Club Exemple", "Camille", "camille@example.org")}))
    rows = [
        service(3, client_type="Exté", recipient="Atelier", contact="x@example.org"),
        service(4, client_type="Inté", recipient="Sam", contact="old@example.org"),
        service(5, client_type="Asso", recipient="Club", contact=""),
        service(6, client_type="Inté", recipient="Lou", contact="lou@example.org"),
        service(7, client_type="Inté", recipient="Sam", contact="new@example.org"),
        service(8, client_type="Asso", recipient="CLUB", contact=""),
        service(9, client_type="Asso", recipient="Inconnu", contact="i@example.org"),
        service(10, client_type="Inté", recipient="Sam", contact=""),
    ]
    classified = selection.classify_pending(selection.pending_orders(ledger(spark, rows)), directory)
    return selection.billed_orders(classified), directory


def test_processing_order_groups_each_client(spark):
    orders, _ = billed(spark)
    ranked = recipients.processing_order(orders.select("line", "recipient_key", "type_rank"))
    got = {r["line"]: r["rank"] for r in ranked.collect()}
    assert got == {5: 1, 8: 2, 4: 3, 7: 4, 6: 5, 3: 6}


def test_routing_first_name_last_address(spark):
    orders, directory = billed(spark)
    routing = recipients.recipient_routing(orders, directory)
    got = {r["recipient_key"]: (r["recipient"], r["to"], r["mixed_types"]) for r in routing.collect()}
    assert got == {
        "club": ("Club", "camille@example.org", False),
        "sam": ("Sam", "new@example.org", False),
        "lou": ("Lou", "lou@example.org", False),
        "atelier": ("Atelier", "x@example.org", False),
    }


def test_mixed_type_client_gets_plain_greeting(spark):
    directory = parse_directory(directory_files(spark, {"pulsar": entry("Pulsar", "Noa", "noa@example.org")}))
    rows = [
        service(3, client_type="Exté", recipient="PULSAR", contact="p@example.org", order_date="1/2/2024",
                description="Affiches", total_text="8,00€", qty_a1="2"),
        service(4, client_type="Asso", recipient="Pulsar", order_date=None, description="Stickers",
                total_text=None),
    ]
    classified = selection.classify_pending(selection.pending_orders(ledger(spark, rows)), directory)
    orders = selection.billed_orders(classified)
    routing = recipients.recipient_routing(orders, directory)
    r = routing.collect()[0]
    assert (r["client_type"], r["recipient"], r["to"], r["mixed_types"]) == ("Asso", "Pulsar", "p@example.org", True)

    from facturo.settings import Issuer

    issuer = Issuer({"short_name": "Atelier", "long_name": "L'Atelier", "treasurer_1": "Alex",
                     "treasurer_phone": "00 00 00 00 00"})
    body = messages.message_bodies(orders, routing, issuer).collect()[0]["body"]
    assert body.startswith("Hello,\n\n2 prestation(s) ont été réalisées par Atelier pour l'association Pulsar :\n")
    assert "-  : Stickers, \n- 1/2/2024 : Affiches, 8,00€\n\nTu trouveras " in body
    assert body.endswith("Alex\nTrésorier de Atelier\n00 00 00 00 00")

"""Invoice content: bill-to block, item table, dates and issuer details.

An invoice is one structured row per billed order rather than a word
processor file; a renderer can lay it out. Everything here is a projection
over the billed orders plus a join to one-row-per-recipient facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturo.functions.dates import french_date_label
from facturo.functions.money import excluding_tax, including_tax, typed_total_label
from facturo.functions.numbers import receipt_paths as path_columns
from facturo.settings import BillingRun, Issuer

# Column titles of the invoice's item table.
TABLE_HEADER: tuple[str, ...] = ("Qté", "Désignation", "Prix unitaire", "TVA", "Tot. ligne")
# VAT cell of every item: the issuer is not subject to VAT.
NO_VAT = "Non applicable"
# Label of the amount due, in the last row of the item table.
AMOUNT_DUE = "Net à payer"


def bill_to_by_key(routing: DataFrame, directory: DataFrame) -> DataFrame:
    """Per key: the bill-to text shared by all of its invoices.

    A key whose first order is an association's is billed to the official
    name and address of its directory entry (a missing field prints as
    ``''``); any other key to the name as spelled on its first order.
    """
    entries = directory.select("org_key", "official_name", "address")
    joined = routing.join(entries, routing["recipient_key"] == entries["org_key"], "left")
    asso_block = F.concat(
        F.coalesce(F.col("official_name"), F.lit("")), F.lit("\n"), F.coalesce(F.col("address"), F.lit(""))
    )
    bill_to = F.when(F.col("first_type_rank") == 0, asso_block).otherwise(F.col("recipient"))
    return joined.select("recipient_key", bill_to.alias("bill_to"))


def with_bill_to(orders: DataFrame, routing: DataFrame, directory: DataFrame) -> DataFrame:
    """``orders`` with the ``bill_to`` text of their client, from its first order.

    The per-key table is derived from the orders; adaptive execution
    broadcasts it once its measured size is known to be small.
    """
    per_key = bill_to_by_key(routing, directory).withColumnRenamed("recipient_key", "_key")
    joined = orders.join(per_key, orders["recipient_key"].eqNullSafe(per_key["_key"]), "left")
    return joined.drop("_key")


def bill_to_block(orders: DataFrame, routing: DataFrame, directory: DataFrame) -> DataFrame:
    """``(line, bill_to)`` for each order."""
    return with_bill_to(orders, routing, directory).select("line", "bill_to")


def receipt_table(items: Column, total_text: Column) -> Column:
    """The item table as rows of five text cells.

    Header; one row per item (integer quantity, designation, unit price
    excluding tax, VAT note, line total including tax); two blank rows; and
    the amount due, which is the total typed in the ledger.
    """
    header = F.array(*[F.lit(h) for h in TABLE_HEADER])
    rows = F.transform(
        items,
        lambda x: F.array(
            x["quantity"].cast("string"),
            x["designation"],
            excluding_tax(x["unit_price"]),
            F.lit(NO_VAT),
            including_tax(x["line_total"]),
        ),
    )
    blank = F.array(*[F.lit("")] * 5)
    due = F.array(F.lit(""), F.lit(""), F.lit(""), F.lit(AMOUNT_DUE), typed_total_label(total_text))
    return F.concat(F.array(header), rows, F.array(blank, blank, due))


def receipt_table_rows(orders_with_items: DataFrame) -> DataFrame:
    """One row per table row: ``(line, row_no, cells)``, ``row_no`` from 0."""
    table = receipt_table(F.col("items"), F.col("total_text"))
    return orders_with_items.select("line", F.posexplode(table).alias("row_no", "cells")).select(
        "line", F.col("row_no").cast("int").alias("row_no"), "cells"
    )


def tax_labels(orders_with_items: DataFrame) -> DataFrame:
    """Per item: unit price excluding tax, line total and order total including tax."""
    exploded = orders_with_items.select("line", "total_text", F.inline("items"))
    return exploded.select(
        "line",
        "item_pos",
        excluding_tax("unit_price").alias("unit_label"),
        including_tax("line_total").alias("total_label"),
        typed_total_label("total_text").alias("order_label"),
    )


def receipt_paths(assignments: DataFrame, period: str) -> DataFrame:
    paths = path_columns(F.lit(period), F.col("receipt_no"))
    return assignments.select("line", *[c.alias(name) for name, c in paths.items()])


def receipt_documents(
    numbered: DataFrame,
    run: BillingRun,
    issuer: Issuer,
    issue_date: Column | None = None,
) -> DataFrame:
    """One structured invoice per numbered order.

    ``numbered`` has ``line``, ``receipt_no``, ``period``, ``total_text``,
    ``items`` and ``bill_to``. Invoices are dated ``issue_date``
    (a column, for orders numbered on different days) or the run's issue date.
    """
    issue = F.to_date(issue_date) if issue_date is not None else F.lit(run.issue_date)
    due = F.date_add(issue, run.payment_term_days)
    return numbered.select(
        "line",
        "receipt_no",
        "period",
        F.concat("receipt_no", F.lit(".pdf")).alias("file_name"),
        french_date_label(issue).alias("issue_label"),
        french_date_label(due).alias("due_label"),
        "bill_to",
        receipt_table(F.col("items"), F.col("total_text")).alias("table"),
        typed_total_label("total_text").alias("total_label"),
        issuer.lit("payment_methods").alias("payment_methods"),
        issuer.lit("payee").alias("payee"),
        issuer.lit("iban").alias("iban"),
        issuer.lit("bic").alias("bic"),
        issuer.lit("treasurer_1").alias("treasurer_1"),
        issuer.lit("treasurer_2").alias("treasurer_2"),
    )



def invoice_text(issuer: Issuer) -> Column:
    """The printable text of a row of :func:`receipt_documents`; a null prints as ''."""
    def line(*parts: str | Column) -> Column:
        return F.concat(*[F.lit(p) if isinstance(p, str) else F.coalesce(p, F.lit("")) for p in parts])

    cells = F.transform("table", lambda row: F.array_join(row, "\t", ""))
    lines = [
        line("FACTURE"),
        line(issuer.lit("legal_name")),
        line(issuer.lit("address")),
        line("Facturé à"),
        line(F.col("bill_to")),
        line("Détails"),
        line("Numéro de facture ...............", F.col("receipt_no")),
        line("Date de la facture ................", F.col("issue_label")),
        line("Mode de règlement .............", F.col("payment_methods")),
        line("Date d'échéance .................", F.col("due_label")),
        line("Responsables"),
        line(F.col("treasurer_2"), " en qualité de Trésorier de ", issuer.lit("legal_name")),
        line(F.col("treasurer_1"), " en qualité de Trésorier de ", issuer.lit("short_name")),
        line(""),
        F.array_join(cells, "\n"),
        line(""),
        line(""),
        line("Établir tous les chèques à l'ordre de ", F.col("payee")),
        line(""),
        line("Domiciliation bancaire pour les règlements par virement : ", issuer.lit("account_number")),
        line(""),
        line("IBAN : ", F.col("iban")),
        line("BIC : ", F.col("bic")),
    ]
    return F.concat_ws("\n", *lines)

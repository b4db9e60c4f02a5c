"""One e-mail per billed recipient: its text, attachments and outbox row.

A message lists the recipient's orders in processing order. Within one key
that order is simply ``(type_rank, line)``, so bodies need no global rank.
Lists are built in sorted chunks (see :mod:`facturo.operators.grouping`), so
a recipient holding a large share of the orders is not sorted by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturo.functions.text import is_blank
from facturo.operators.grouping import chunk_of, ordered_lists
from facturo.schema import ASSOCIATION, OUTSIDE, STUDENT
from facturo.settings import Issuer

# Message wording, by client type. Associations and students are addressed
# informally (tu), outside clients formally (vous).
SUBJECT_PREFIX = "Facture(s) "
COUNT_SENTENCE = " prestation(s) ont été réalisées par "
FOR_ASSOCIATION = " pour l'association "
FOR_CLIENT = " pour "
FOR_STUDENT = " pour toi"
FIND_FORMAL = "\nVous trouverez "
FIND_INFORMAL = "\nTu trouveras "
CLOSING = (
    "en pièces jointes les factures correspondantes.\n"
    "Merci de confirmer le paiement de ces facture(s) en répondant à ce mail.\n\n"
    "Bonne journée,\n"
)
TREASURER_OF = "\nTrésorier de "


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def order_line(date: Column, description: Column, total_text: Column) -> Column:
    """``- <date> : <description>, <total>`` and a newline; a null prints as ''."""
    return F.concat(
        F.lit("- "), _text(date), F.lit(" : "), _text(description), F.lit(", "), _text(total_text), F.lit("\n")
    )


def order_lists(orders: DataFrame) -> DataFrame:
    """Per key: the number of orders and their lines of text in processing order.

    Within one key, processing order is ``(type_rank, line)``; lines are
    chunked by ``line`` so a hot key's lines are sorted by many tasks.
    """
    lists = ordered_lists(
        orders,
        "recipient_key",
        order=F.struct(F.col("type_rank"), F.col("line")),
        chunk=F.struct(F.col("type_rank"), chunk_of(F.col("line"))),
        value=order_line(F.col("order_date"), F.col("description"), F.col("total_text")),
    )
    return lists.select(
        "recipient_key", F.col("n").alias("n_orders"), F.array_join("values", "").alias("order_text")
    )


def message_frame(
    client_type: Column,
    name: Column,
    first_name: Column,
    mixed_types: Column,
    n_orders: Column,
    issuer: Issuer,
) -> tuple[Column, Column]:
    """The text of a message before its list of orders, and after it."""
    short, long = issuer.lit("short_name"), issuer.lit("long_name")
    greet_asso = F.when(mixed_types | is_blank(first_name), F.lit("Hello,")).otherwise(
        F.concat(F.lit("Hello "), first_name, F.lit(","))
    )
    opening = (
        F.when(client_type == F.lit(ASSOCIATION), greet_asso)
        .when(client_type == F.lit(OUTSIDE), F.lit("Bonjour,"))
        .when(client_type == F.lit(STUDENT), F.lit("Hello,"))
    )
    done_by = (
        F.when(client_type == F.lit(ASSOCIATION), F.concat(short, F.lit(FOR_ASSOCIATION), _text(name)))
        .when(client_type == F.lit(OUTSIDE), F.concat(long, F.lit(FOR_CLIENT), _text(name)))
        .otherwise(F.concat(short, F.lit(FOR_STUDENT)))
    )
    find = F.when(client_type == F.lit(OUTSIDE), F.lit(FIND_FORMAL)).otherwise(F.lit(FIND_INFORMAL))
    before = F.concat(
        opening, F.lit("\n\n"), n_orders.cast("string"), F.lit(COUNT_SENTENCE), done_by, F.lit(" :\n")
    )
    after = F.concat(
        find,
        F.lit(CLOSING),
        issuer.lit("treasurer_1"),
        F.lit(TREASURER_OF),
        short,
        F.lit("\n"),
        issuer.lit("treasurer_phone"),
    )
    return before, after


def message_headers(orders: DataFrame, routing: DataFrame, issuer: Issuer) -> DataFrame:
    """One small row per client: all of its message but the list of orders.

    ``recipient_key, subject, sender, to, n_orders, opening, closing``. The
    message's text is the opening, the client's rows of :func:`order_rows` in
    their order, and the closing.
    """
    counts = orders.groupBy("recipient_key").agg(F.count("*").alias("n_orders"))
    joined = counts.join(routing, counts["recipient_key"].eqNullSafe(routing["recipient_key"]), "left")
    opening, closing = message_frame(
        F.col("client_type"), F.col("recipient"), F.col("treasurer_first_name"),
        F.coalesce("mixed_types", F.lit(False)), F.col("n_orders"), issuer,
    )
    return joined.select(
        counts["recipient_key"],
        F.concat(F.lit(SUBJECT_PREFIX), issuer.lit("short_name")).alias("subject"),
        issuer.lit("sender_email").alias("sender"),
        "to", "n_orders", opening.alias("opening"), closing.alias("closing"),
    )


def message_bodies(orders: DataFrame, routing: DataFrame, issuer: Issuer) -> DataFrame:
    """``(recipient_key, body)`` per key of ``orders``.

    ``orders`` holds the billed orders with ``recipient_key``, ``type_rank``,
    ``line``, ``order_date``, ``description`` and ``total_text``. Type, name
    and greeting come from ``routing``.
    """
    lists = order_lists(orders)
    joined = lists.join(routing, lists["recipient_key"].eqNullSafe(routing["recipient_key"]), "left")
    before, after = message_frame(
        F.col("client_type"),
        F.col("recipient"),
        F.col("treasurer_first_name"),
        F.coalesce(F.col("mixed_types"), F.lit(False)),
        F.col("n_orders"),
        issuer,
    )
    body = F.concat(before, F.col("order_text"), after)
    return joined.select(lists["recipient_key"], body.alias("body"))


def message_attachments(
    assignments: DataFrame,
    order: Column | None = None,
    chunk: Column | None = None,
) -> DataFrame:
    """Per key: the PDF file names of its invoices in processing order.

    By default the order is the run's ``rank``, chunked by rank; a caller
    whose orders have no rank passes its own order and chunk columns.
    """
    order = F.col("rank") if order is None else order
    chunk = chunk_of(F.col("rank")) if chunk is None else chunk
    files = ordered_lists(
        assignments, "recipient_key", order=order, chunk=chunk,
        value=F.concat(F.col("receipt_no"), F.lit(".pdf")),
    )
    return files.select("recipient_key", F.col("values").alias("attachments"), F.col("n").alias("n_files"))


def positions(orders: DataFrame) -> DataFrame:
    """Numbered orders with their ``position``, from 1, in their client's message.

    A client's orders hold consecutive ranks in processing order, so the
    position is the rank less the client's first rank, plus one. The first
    rank is a partial-then-final ``min``, and no list is built: a client
    holding a third of the orders is spread over as many tasks as its rows.
    """
    firsts = orders.groupBy("recipient_key").agg(F.min("rank").alias("_first_rank"))
    firsts = firsts.withColumnRenamed("recipient_key", "_key")
    joined = orders.join(firsts, orders["recipient_key"].eqNullSafe(firsts["_key"]), "inner")
    return joined.withColumn("position", F.col("rank") - F.col("_first_rank") + 1).drop("_key", "_first_rank")


def order_rows(positioned: DataFrame) -> DataFrame:
    """One row per order listed in a message: ``recipient_key, position, text``."""
    text = order_line(F.col("order_date"), F.col("description"), F.col("total_text"))
    return positioned.select("recipient_key", "position", text.alias("text"))


def attachment_rows(positioned: DataFrame) -> DataFrame:
    """One row per invoice file of a message: ``recipient_key, position, file_name``."""
    return positioned.select("recipient_key", "position", F.concat("receipt_no", F.lit(".pdf")).alias("file_name"))


def assembled(headers: DataFrame, order_texts: DataFrame, attachments: DataFrame) -> DataFrame:
    """Whole messages from their stored parts, for a sender that wants one row per client.

    ``recipient_key, subject, sender, to, body, attachments``. A row holds all
    of a client's orders, so runs store the parts and only this view joins them.
    """
    def lists(rows: DataFrame, value: str) -> DataFrame:
        found = ordered_lists(rows, "recipient_key", F.col("position"), chunk_of(F.col("position")), F.col(value))
        return found.select(F.col("recipient_key").alias("_key"), F.col("values").alias(value))

    texts, files = lists(order_texts, "text"), lists(attachments, "file_name")
    listed = headers.join(texts, headers["recipient_key"].eqNullSafe(texts["_key"]), "left").drop("_key")
    joined = listed.join(files, listed["recipient_key"].eqNullSafe(files["_key"]), "left")
    return joined.select(
        "recipient_key", "subject", "sender", "to",
        F.concat("opening", F.array_join("text", ""), "closing").alias("body"),
        F.col("file_name").alias("attachments"),
    )

"""Clients across their invoices: likely misspellings, account statements and how many there are."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facturo.functions.invoices import invoice_month, is_paid, typed_amount
from facturo.functions.text import is_filled, recipient_key
from facturo.operators.corrections import content_digest
from facturo.operators.grouping import chunk_of
from facturo.operators.joins import broadcast_if_small
from facturo.operators.numbering import duplicate_receipt_numbers
from facturo.settings import PAID_METHODS
from facturo.sinks.writers import saved

# Shorter names often differ by one letter without being the same client.
LEAST_NAME_CHARS = 5
# Registers of a distinct-count sketch, as a power of two: a standard error below 1%.
SKETCH_SIZE = 14


def without_marks(text: Column) -> Column:
    """``text`` decomposed, without its accents and other marks."""

    @F.pandas_udf("string")
    def strip(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda t: "".join(c for c in unicodedata.normalize("NFD", t) if unicodedata.category(c)[0] != "M"),
            na_action="ignore",
        )

    return strip(text)


def plain_name(key: Column) -> Column:
    """``key`` without accents, outer white space, and more than one space in a row."""
    spaced = F.regexp_replace(without_marks(key), r"(?U)\s+", " ")
    return F.regexp_replace(spaced, r"\A | \z", "")


def one_slip_apart(names: DataFrame) -> DataFrame:
    """Pairs of distinct ``name`` values that differ by one typing slip: ``name_a, name_b``.

    A slip is one character added, missing or replaced, or two neighbours
    swapped. Every name is listed with each of its characters left out. Two
    names are one slip apart when such a rest equals the other name; when they
    have the same rest at the same place; or when they have it at neighbouring
    places by leaving out the same character. So only names that match meet.
    """
    rests = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.struct(
        i.alias("place"),
        F.concat(F.substr("name", F.lit(1), i - 1), F.substr("name", i + 1)).alias("rest"),
        F.substr("name", i, F.lit(1)).alias("left_out"),
    ))
    whole = F.array(F.struct(F.lit(0).alias("place"), F.col("name").alias("rest"), F.lit("").alias("left_out")))
    variants = names.select("name", F.explode(F.concat(whole, rests)).alias("v")).select("name", "v.*")
    a, b = variants.alias("a"), variants.alias("b")
    place_a, place_b = F.col("a.place"), F.col("b.place")
    match = (
        ((place_a == 0) & (place_b > 0))
        | ((place_a > 0) & (place_a == place_b))
        | ((place_a > 0) & (place_b == place_a + 1) & (F.col("a.left_out") == F.col("b.left_out")))
    )
    pairs = a.join(b, (F.col("a.rest") == F.col("b.rest")) & match & (F.col("a.name") != F.col("b.name")))
    return pairs.select(
        F.least("a.name", "b.name").alias("name_a"), F.greatest("a.name", "b.name").alias("name_b")
    ).distinct()


def client_name_matches(ledger: DataFrame) -> DataFrame:
    """Clients that are probably one: ``key_a, key_b, slips, n_orders_a, n_orders_b``."""
    keys = ledger.where(F.col("recipient").isNotNull()).groupBy(recipient_key().alias("key")).agg(F.count("*").alias("n_orders"))
    clients = saved(keys.withColumn("name", plain_name(F.col("key"))).where("name <> ''"))
    near = one_slip_apart(clients.where(F.length("name") >= LEAST_NAME_CHARS).select("name").distinct())

    def side(letter: str) -> DataFrame:
        return clients.select(
            F.col("name").alias(f"name_{letter}"), F.col("key").alias(f"key_{letter}"),
            F.col("n_orders").alias(f"n_orders_{letter}"),
        )

    a, b = side("a"), side("b")
    same = a.join(b, (F.col("name_a") == F.col("name_b")) & (F.col("key_a") < F.col("key_b"))).withColumn("slips", F.lit(0))
    other = near.join(a, "name_a").join(b, "name_b").withColumn("slips", F.lit(1))
    swapped = F.col("key_a") > F.col("key_b")
    return same.unionByName(other).select(
        F.least("key_a", "key_b").alias("key_a"), F.greatest("key_a", "key_b").alias("key_b"), "slips",
        F.when(swapped, F.col("n_orders_b")).otherwise(F.col("n_orders_a")).alias("n_orders_a"),
        F.when(swapped, F.col("n_orders_a")).otherwise(F.col("n_orders_b")).alias("n_orders_b"),
    )


def running_client_balance(ledger: DataFrame, paid_methods: tuple[str, ...] = PAID_METHODS) -> DataFrame:
    """Each invoice with what its client owed after it: ``line, recipient_key, receipt_no, amount, balance``.

    A row typed twice is one invoice, at its first line. A client's invoices
    are summed in ranges of lines, and each range starts from the sum of those
    before it, so a client with very many invoices is shared by many tasks.
    """
    invoices = invoices_once(ledger, paid_methods).withColumn("chunk", chunk_of(F.col("line")))
    owing = F.sum(F.when(~F.col("paid"), F.col("amount")))
    before = Window.partitionBy("client").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = invoices.groupBy("client", "chunk").agg(owing.alias("open"))
    earlier = sums.select("client", "chunk", F.sum("open").over(before).alias("earlier"))
    inside = owing.over(Window.partitionBy("client", "chunk").orderBy("line"))
    joined = invoices.withColumn("inside", inside).join(earlier, ["client", "chunk"])
    owed = F.coalesce("earlier", F.lit(0)) + F.coalesce("inside", F.lit(0))
    key = F.when(F.col("client") != "", F.substr("client", F.lit(2)))
    return joined.select("line", key.alias("recipient_key"), "receipt_no", "amount", owed.cast("decimal(38,2)").alias("balance"))


def client_id() -> Column:
    """The client key after a sign, or blank without a client: never null, so that plain joins and groups can use it."""
    return F.coalesce(F.concat(F.lit("="), recipient_key()), F.lit(""))


def invoices_once(ledger: DataFrame, paid_methods: tuple[str, ...]) -> DataFrame:
    """Each invoice at its first line: ``line, client, receipt_no, amount, paid``.

    Rows typed twice share their number, so only rows whose number is on
    several lines are compared, by a digest of their values.
    """
    filled = ledger.where(is_filled("receipt_no"))
    shared = saved(duplicate_receipt_numbers(filled).select("receipt_no", F.lit(True).alias("shared")))
    values = ["client", "receipt_no", "amount", "paid"]
    rows = saved(filled.join(broadcast_if_small(shared), "receipt_no", "left").select(
        "line", client_id().alias("client"), "receipt_no", typed_amount().alias("amount"), is_paid(paid_methods).alias("paid"),
        F.when(F.col("shared"), content_digest()).alias("content"),
    ))
    compared = rows.where("content is not null").groupBy("content", *values).agg(F.min("line").alias("line"))
    return rows.where("content is null").select("line", *values).unionByName(compared.select("line", *values))


def month_sketches(ledger: DataFrame) -> DataFrame:
    """A distinct-count sketch of each month's invoiced clients: ``invoice_month, clients``."""
    # A sketch passes over empty strings, and one client has no name.
    client = F.concat(F.lit("="), recipient_key())
    invoices = ledger.select(invoice_month().alias("invoice_month"), client.alias("client")).where("invoice_month is not null")
    return invoices.groupBy("invoice_month").agg(F.hll_sketch_agg("client", SKETCH_SIZE).alias("clients"))


def client_reach(sketches: DataFrame) -> DataFrame:
    """Distinct clients from each month to each later one: ``first_month, last_month, n_clients``.

    ``sketches`` may have several rows for a month. Its months are few, whatever
    the number of invoices.
    """
    months = saved(sketches.groupBy("invoice_month").agg(F.hll_union_agg("clients").alias("clients")))
    every = months.agg(F.collect_set("invoice_month")).scalar()
    ranges = months.withColumn("every", every).select(
        F.explode(F.filter("every", lambda month: month <= F.col("invoice_month"))).alias("first_month"),
        F.col("invoice_month").alias("last_month"), "clients",
    )
    so_far = F.hll_union_agg("clients").over(Window.partitionBy("first_month").orderBy("last_month"))
    return ranges.select("first_month", "last_month", F.hll_sketch_estimate(so_far).cast("double").alias("n_clients"))

"""Secrets in texts: assigned passwords and tokens, access keys, hex keys and other random strings.

Three patterns find secrets of known form. Any other long string of letters
and digits is a candidate. A window slides over its characters, and the string
is reported if some window's Shannon entropy reaches what random strings of
its character class have. The entropy is kept up from the counts of the one
character that enters the window and the one that leaves it.

Everything is expressed in Spark's own functions, so no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUE = "[A-Za-z0-9+/_.=-]"
KINDS = ("assign", "access", "hex", "random")
ASSIGN = rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?+({VALUE}++)"""
ACCESS = r"(AKIA[A-Z0-9]{16,}+)"
HEX = r"([0-9a-f]{24,}+)"
LEAST_ASSIGNED = 6

# A candidate: 20 or more characters in a row, both letters and digits among them.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])([A-Za-z0-9+/_=-]{20,}+)"
)
WINDOW = 20
# Character classes, narrowest first, and the entropy in bits that a window must reach.
CLASSES = ((r"\A[0-9a-fA-F-]+\z", 3.1), (r"\A[0-9A-Z]+\z|\A[0-9a-z]+\z", 3.6), (r"", 3.8))
# Parts that are no secrets: UUIDs, words and numbers between separators, and the separators.
WORD = r"(?:[A-Za-z]?[a-z]{1,14}+[0-9]{0,3}+|[A-Z]{1,14}+[0-9]{0,3}+|[0-9]{1,8}+)(?![A-Za-z0-9])"
PLAIN = rf"(?<![A-Za-z0-9])(?:[0-9a-fA-F]{{8}}(?:-[0-9a-fA-F]{{4}}){{3}}-[0-9a-fA-F]{{12}}(?![A-Za-z0-9])|{WORD})|[+/_=-]"
# With fewer characters outside those parts, a string is a path or joined words.
LEAST_UNKNOWN = WINDOW // 2
# A placeholder names itself inside the random part; as a word of its own it is only a part of a path or prefix.
PLACEHOLDER = rf"(?<![A-Za-z0-9])(?!{WORD})[A-Za-z0-9]*?(?i:example|sample|placeholder|dummy|changeme)"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column], start: int) -> Column:
    """``combine`` of each element of the integer array ``values`` and all before it, from ``start`` on.

    Appending to an array copies it. So the elements are taken in blocks, each
    of about as many as there are blocks, which start from the blocks before.
    """

    def of_block(block: Column, before: Column) -> Column:
        state = F.struct(before.alias("last"), F.array().cast("array<int>").alias("found"))

        def add(state: Column, value: Column) -> Column:
            last = combine(state["last"], value)
            return F.struct(last.alias("last"), F.array_append(state["found"], last).alias("found"))

        return F.aggregate(block, state, add, lambda state: state["found"])

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(start), lambda last, value: combine(last, value))

    def of_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: total(block))
        return bound(totals, lambda all_totals: F.flatten(F.transform(
            blocks, lambda block, k: of_block(block, total(F.slice(all_totals, 1, k)))
        )))

    def in_blocks(elements: Column) -> Column:
        each = F.ceil(F.sqrt(F.size(elements))).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.size(elements), each), lambda first: F.slice(elements, first, each))
        return F.when(F.size(elements) > 0, bound(blocks, of_blocks)).otherwise(F.array().cast("array<int>"))

    return bound(values, in_blocks)


def located(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` with their places: ``start, end`` (code points), ``value`` (group 1).

    The text between the matches tells how far apart they are.
    """
    lengths = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.char_length)
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))

    def place(found: Column) -> Column:
        steps = F.zip_with(F.slice(found["gaps"], 1, F.size(found["lengths"])), found["lengths"], lambda gap, length: gap + length)
        ends = running(steps, lambda total, step: total + step, 0)
        return F.transform(F.arrays_zip(ends.alias("end"), found["lengths"].alias("length"), found["values"].alias("value")), lambda s: F.struct(
            (s["end"] - s["length"]).alias("start"), s["end"].alias("end"), s["value"].alias("value")
        ))

    found = F.struct(gaps.alias("gaps"), lengths.alias("lengths"), values.alias("values"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(F.regexp_like(text, F.lit(pattern)), bound(found, place)).otherwise(none)


def apart(candidates: Column, known: Column) -> Column:
    """The ``candidates`` that share no character with a span in ``known``.

    In order of their starts, a candidate overlaps the known span before it
    that reaches farthest, or the next one after it, or none.
    """
    far = 2**31 - 1
    every = F.array_sort(F.concat(
        F.transform(known, lambda k: F.struct(
            k["start"].alias("start"), F.lit(0).alias("is_new"), k["end"].alias("end"), F.lit("").alias("value"))),
        F.transform(candidates, lambda c: F.struct(
            c["start"].alias("start"), F.lit(1).alias("is_new"), c["end"].alias("end"), c["value"].alias("value"))),
    ))

    def choose(spans: Column) -> Column:
        reached = running(F.transform(spans, lambda s: F.when(s["is_new"] == 0, s["end"]).otherwise(0)), F.greatest, 0)
        starts = F.transform(F.reverse(spans), lambda s: F.when(s["is_new"] == 0, s["start"]).otherwise(far))
        following = F.reverse(running(starts, F.least, far))
        free = F.filter(
            F.arrays_zip(spans.alias("span"), reached.alias("reached"), following.alias("following")),
            lambda s: (s["span"]["is_new"] == 1) & (s["reached"] <= s["span"]["start"]) & (s["following"] >= s["span"]["end"]),
        )
        return F.transform(free, lambda s: s["span"])

    return F.when((F.size(known) > 0) & (F.size(candidates) > 0), bound(every, choose)).otherwise(
        F.transform(candidates, lambda c: F.struct(c["start"].alias("start"), F.lit(1).alias("is_new"), c["end"].alias("end"), c["value"].alias("value")))
    )


def weight(count: Column) -> Column:
    """What a character seen ``count`` times takes off a window's entropy, times the window's length."""
    table = F.array(*[F.lit(n * log2(n) if n else 0.0) for n in range(WINDOW + 1)])
    return F.get(table, count)


def highest_entropy(value: Column) -> Column:
    """The largest Shannon entropy, in bits, of any window of ``value``."""
    # As the variable of a transform, the characters are split once and not at every step.
    return F.get(F.transform(F.array(F.split(value, "")), highest_of_windows), F.lit(0))


def highest_of_windows(chars: Column) -> Column:
    """The largest entropy of any window of the array ``chars``."""

    def seen(char: Column, first: Column, length: int) -> Column:
        return F.size(F.filter(F.slice(chars, first, length), lambda other: other == char))

    def slide(state: Column, last: Column) -> Column:
        """Let character number ``last`` in, and out the one that is now before the window."""
        first = last - WINDOW + 1
        entering, leaving = F.get(chars, last - 1), F.get(chars, first - 2)
        count_in = F.when(first > 0, seen(entering, F.greatest(first, F.lit(1)), WINDOW)).otherwise(
            F.size(F.filter(F.slice(chars, 1, last), lambda other: other == entering)))
        total = state["total"] + weight(count_in) - weight(count_in - 1)
        # The entering character is not in the old window yet, so it counts only if it equals the leaving one.
        count_out = F.when(first > 1, seen(leaving, first - 1, WINDOW)).otherwise(0)
        same = (entering == leaving) & (first > 1)
        total = F.when(first <= 1, total).when(same, state["total"]).otherwise(total - weight(count_out) + weight(count_out - 1))
        entropy = F.when(first > 0, F.lit(log2(WINDOW)) - total / WINDOW).otherwise(0.0)
        return F.struct(total.alias("total"), F.greatest(state["best"], entropy).alias("best"))

    state = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.size(chars)), state, slide, lambda state: state["best"])


def is_random(value: Column) -> Column:
    """Whether ``value`` has a window as random as its character class asks, and is no path, joined words or placeholder."""
    least = F.coalesce(*[F.when(F.regexp_like(value, F.lit(pattern)), bits) for pattern, bits in CLASSES])
    unknown = F.char_length(F.regexp_replace(value, PLAIN, ""))
    return (unknown >= LEAST_UNKNOWN) & ~F.regexp_like(value, F.lit(PLACEHOLDER)) & (highest_entropy(value) >= least)


def of_kind(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(documents: DataFrame) -> DataFrame:
    """Secrets of each document: ``doc_id, n_assign, n_access, n_hex``, ``base`` spans and all ``spans``.

    ``base`` holds the spans of the three known forms, which are also counted;
    ``spans`` adds random strings that overlap none of them. Spans are written
    ``kind:start:end`` in code points, end exclusive. One row per input row,
    repeated rows included; null and empty texts have no spans. Other columns
    are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = documents.select(
        "doc_id",
        F.filter(located(text, ASSIGN), lambda s: F.char_length(s["value"]) >= LEAST_ASSIGNED).alias("assign"),
        located(text, ACCESS).alias("access"),
        located(text, HEX).alias("hex"),
        located(text, CANDIDATE).alias("candidates"),
    )
    base = found.select(
        "doc_id", "candidates",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.concat(*[of_kind(F.col(kind), number) for number, kind in enumerate(KINDS[:3])]).alias("known"),
    )
    random = F.filter(apart(F.col("candidates"), F.col("known")), lambda c: is_random(c["value"]))
    return base.select(
        "doc_id", "n_assign", "n_access", "n_hex",
        joined(F.col("known")).alias("base"),
        joined(F.concat("known", of_kind(random, 3))).alias("spans"),
    )

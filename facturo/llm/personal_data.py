"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Well-formed data is always reported. What only resembles it (an address spelled
with "(at)", a phone number without its country code, a card number with a wrong
check digit) is a candidate. Three labelers vote on every candidate: its format,
lists of what such data is made of, and the words just before it.
Expectation-maximisation over all candidates of the corpus estimates how reliable
each labeler is, and so how likely each candidate is personal data. A logistic
regression learns those chances from the votes, the size and the word before, and
decides.

Candidates that look the same to the models are counted as one row, so both are
trained on the whole corpus from a table of a bounded size.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from ipaddress import IPv4Address
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturo.sinks.writers import saved, scratch_root

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

SPELLED_AT = re.compile(r" ?[(\[](?:at|AT)[)\]] ?")
SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:(?:\.| ?[(\[](?:dot|DOT)[)\]] ?)[A-Za-z0-9-]++)+")
LOCAL_PHONE = re.compile(r"(?<![0-9.+-])(?:\([0-9]{2,4}\) ?|0[0-9]{1,3}[ .-])[0-9]{2,4}(?:[ .-][0-9]{2,4}){1,4}(?![0-9])")

# Generic ends of internet addresses; those of countries have two letters.
GENERIC_ENDS = {"com", "org", "net", "edu", "gov", "mil", "int", "info", "biz", "name", "pro", "io", "app", "dev"}
# First digits and lengths of the card numbers that the large networks issue.
CARD_NETWORKS = re.compile(
    r"4(?:[0-9]{12}|[0-9]{15}|[0-9]{18})|(?:5[1-5]|2[2-7])[0-9]{14}|3[47][0-9]{13}|3(?:0[0-5]|[689][0-9])[0-9]{11}"
    r"|35[0-9]{14}|6(?:011|4[4-9][0-9]|5[0-9]{2})[0-9]{12}|62[0-9]{14,17}"
)
# Country codes of one, two and three digits; within a country, numbers start with a single zero or an area in brackets.
CALLING_CODES = re.compile(
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|(?:2[1-689]|3[578]|42|5[09]|6[7-9]|8[0578]|9[679])[0-9])"
    r"|\(?0[1-9]|\([2-9]"
)
# Words that announce data of each kind, and words that announce other numbers.
CONTEXT = {
    "email": re.compile(r"mail|contact|write|correo|kontakt|adresse", re.I),
    "ip": re.compile(r"\bip\b|address|server|host|client|login", re.I),
    "card": re.compile(r"card|visa|master|amex|carte|karte|tarjeta|pay", re.I),
    "phone": re.compile(r"phone|\btel|call|mobile|fax|contact|appel|anruf|llam", re.I),
}
OTHER_NUMBERS = re.compile(
    r"order|invoice|isbn|serial|version|article|\bpart|\bref|size|total|commande|facture|rechnung|bestell|pedido|factura", re.I
)
CONTEXT_CHARS = 30


# Columns of the classifier: kind, three votes, size, and the word before by its hash.
WORD_BUCKETS = 128
WIDTHS = (len(KINDS), 3, 3, 3, 7, WORD_BUCKETS)
FIRST_COLUMNS = np.cumsum((0, *WIDTHS[:-1]))


@dataclass(frozen=True)
class Span:
    """A stretch of a text (in code points) that may be personal data.

    ``fit`` is the vote of its format: 1 if well-formed, which is reported in
    any case, 0 for another way of writing, -1 if it fails a check.
    """

    kind: str
    start: int
    end: int
    fit: int


def at_signs(text: str, sign: re.Pattern, domain: re.Pattern) -> Iterator[tuple[int, int]]:
    """Addresses around each ``sign``: the longest local part before it and a domain after it."""
    done = 0
    for found in sign.finditer(text):
        if found.start() < done:
            continue
        start = done + len(text[done : found.start()].rstrip(LOCAL_PART))
        done = found.end()
        if start < found.start() and (rest := domain.match(text, found.end())):
            done = rest.end()
            yield start, done


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def only_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


AT = re.compile("@")


def find_spans(text: str) -> list[Span]:
    """All candidates in ``text``: leftmost, and not overlapping within one kind and pattern.

    Those that overlap well-formed data are left out.
    """
    spans = [Span("email", a, b, 1) for a, b in at_signs(text, AT, DOMAIN)]
    for found in IP.finditer(text):
        parts = [part.lstrip("0") for part in found[0].split(".")]
        spans.append(Span("ip", *found.span(), 1 if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts) else -1))
    for found in CARD.finditer(text):
        digits = only_digits(found[0])
        if 13 <= len(digits) <= 19:
            spans.append(Span("card", *found.span(), 1 if passes_luhn(digits) else -1))
    for found in PHONE.finditer(text):
        if 9 <= len(only_digits(found[0])) <= 15:
            spans.append(Span("phone", *found.span(), 1))
    strict = sorted((s for s in spans if s.fit == 1), key=lambda s: s.start)
    others = [s for s in spans if s.fit != 1]
    others += [Span("email", a, b, 0) for a, b in at_signs(text, SPELLED_AT, SPELLED_DOMAIN)]
    others += [Span("phone", *f.span(), 0) for f in LOCAL_PHONE.finditer(text) if 9 <= len(only_digits(f[0])) <= 12]
    starts, reach = [s.start for s in strict], list(accumulate((s.end for s in strict), max))
    return strict + [s for s in others if not (before := bisect_left(starts, s.end)) or reach[before - 1] <= s.start]


def is_listed(kind: str, data: str) -> bool:
    """Whether ``data`` is made of what real data of its kind is made of."""
    if kind == "email":
        end = re.split(r"[^A-Za-z0-9-]+", data)[-1].lower()
        return end in GENERIC_ENDS or (len(end) == 2 and end.isalpha())
    if kind == "ip":
        parts = [part.lstrip("0") or "0" for part in data.split(".")]
        return all(len(p) <= 3 and int(p) <= 255 for p in parts) and IPv4Address(".".join(parts)).is_global
    if kind == "card":
        return CARD_NETWORKS.fullmatch(only_digits(data)) is not None
    return CALLING_CODES.match(data) is not None


def look(text: str, span: Span) -> list[int]:
    """What the models see of a span, as columns of the classifier."""
    near = max(0, span.start - CONTEXT_CHARS)
    announced = 1 if CONTEXT[span.kind].search(text, near, span.start) else 0
    if not announced and OTHER_NUMBERS.search(text, near, span.start):
        announced = -1
    listed = 1 if is_listed(span.kind, text[span.start : span.end]) else -1
    words = re.findall(r"[^\W\d_]+", text[near : span.start].lower())
    bucket = zlib.crc32(words[-1].encode()) % WORD_BUCKETS if words else 0
    values = (KINDS.index(span.kind), span.fit + 1, listed + 1, announced + 1, min((span.end - span.start) // 6, 6), bucket)
    return (FIRST_COLUMNS + values).tolist()


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance that each row of votes is personal data, by expectation-maximisation.

    Each labeler has its own chance of each vote for personal data and for
    other text; votes are independent given the truth. Well-formed data, for
    which the format votes, is taken as certain. The others start from the mean
    vote, and how common personal data is among them is estimated apart.
    """
    certain = patterns[:, 0] == 1
    chance = np.where(certain, 1.0, np.clip(0.5 + patterns.mean(1) / 2, 0.05, 0.95))
    for _ in range(rounds):
        odds = np.zeros(len(patterns))
        for weight, sign in ((chance * counts, 1), ((1 - chance) * counts, -1)):
            odds += sign * np.log(weight[~certain].sum() + 1)
            for labeler in patterns.T:
                for vote in (-1, 0, 1):
                    share = (weight[labeler == vote].sum() + 1) / (weight.sum() + 3)
                    odds[labeler == vote] += sign * np.log(share)
        chance = np.where(certain, 1.0, 1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    return chance


def train_classifier(counted: pd.DataFrame, steps: int = 500) -> np.ndarray:
    """Weight of each column; a candidate whose weights add up to more than zero is personal data.

    ``counted`` has what the models see of the corpus's candidates, each
    different ``look`` once, and its ``count``.
    """
    weights = np.zeros(sum(WIDTHS))
    if counted.empty:
        return weights
    looks = np.array(sorted(zip(map(tuple, counted["look"]), counted["count"])), dtype=object)
    columns, counts = np.array(looks[:, 0].tolist()), looks[:, 1].astype(float)
    target = label_model(columns[:, 1:4] - FIRST_COLUMNS[1:4] - 1, counts)
    share = np.sqrt(counts) / np.sqrt(counts).sum()
    for _ in range(steps):
        error = share * (1 / (1 + np.exp(-weights[columns].sum(1))) - target)
        weights -= np.bincount(columns.ravel(), np.repeat(error, columns.shape[1]), len(weights)) + 1e-3 * weights
    return weights


def candidate_spans(text: Column) -> Column:
    """Array of the candidates in ``text``; null counts as empty."""

    @F.pandas_udf("array<struct<kind int, start int, end int, fit int, look array<int>>>")
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [
            {"kind": KINDS.index(s.kind), "start": s.start, "end": s.end, "fit": s.fit, "look": look(text, s)}
            for s in find_spans(text)
        ])

    return find(F.coalesce(text, F.lit("")))


def accepted_spans(found: DataFrame) -> Column:
    """The well-formed spans in column ``found`` and those that the classifier accepts, trained on all of them.

    At most 4 * 27 * 7 * 128 different looks reach the models.
    """
    looks = found.select(F.explode("found.look").alias("look")).groupBy("look").count()
    weights = F.array(*map(F.lit, train_classifier(looks.toPandas()).tolist()))

    def score(span: Column) -> Column:
        return F.aggregate(span["look"], F.lit(0.0), lambda total, column: total + F.get(weights, column))

    return F.filter("found", lambda s: (s["fit"] == 1) | (score(s) > 0))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind and then start, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def personal_data(documents: DataFrame) -> DataFrame:
    """Personal data of each document: ``doc_id``, well-formed ``base`` spans, all ``spans``, and counts.

    ``n_email, n_ip, n_card, n_phone`` count the well-formed spans. Spans are
    written ``kind:start:end`` in code points, end exclusive. One row per
    input row, repeated rows included; null and empty texts have no spans.
    Other columns are ignored.
    """
    found = saved(documents.select("doc_id", candidate_spans(F.col("text")).alias("found")))
    strict = F.filter("found", lambda s: s["fit"] == 1)
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)
    ]
    return found.select("doc_id", *counts, joined(strict).alias("base"), joined(accepted_spans(found)).alias("spans"))


def mask_text(text: str, spans: str) -> str:
    """``text`` with each of its ``spans`` (``kind:start:end``, comma-joined) replaced by the name of its kind."""
    parts, done = [], 0
    found = [(int(start), -int(end), kind) for kind, start, end in (span.split(":") for span in spans.split(",") if span)]
    for start, end, kind in sorted(found):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, -end)
    return "".join([*parts, text[done:]])


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` masked; rows, other columns, null and empty texts stay.

    The texts are searched once and stored with their candidates, from which
    the classifier is trained before it decides.
    """
    path = scratch_root(documents.sparkSession, "candidates")
    documents.select(F.struct("*").alias("document"), candidate_spans(F.col("text")).alias("found")).write.parquet(path)
    found = documents.sparkSession.read.parquet(path)
    mask = F.pandas_udf(lambda texts, spans: pd.Series(list(map(mask_text, texts, spans)), dtype=object), "string")
    text, spans = F.col("document.text"), joined(accepted_spans(found))
    masked = F.when(spans != "", mask(F.coalesce(text, F.lit("")), spans)).otherwise(text)
    return found.select(F.col("document").withField("text", masked).alias("document")).select("document.*")

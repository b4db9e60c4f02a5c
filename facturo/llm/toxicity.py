"""Toxicity categories predicted by a chain of linear classifiers.

Each category has a logistic regression on which words a text holds. A later
category also sees the probabilities of the earlier ones. While training it
sees those that models fitted without the row itself predict, as it will for
new texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")

# The chain first predicts kinds of toxic documents, then toxicity as such.
KINDS = 2
CATEGORIES = (*(f"kind_{k + 1}" for k in range(KINDS)), "toxic")
# Rows that must hold a word before it counts.
LEAST_ROWS = 5

FOLDS = 3
STEPS = 150
STEP_SIZE = 0.1
RIDGE = 1e-4


# Inflected and compound words share their first letters, which count as a word of their own.
STEM_CHARS = 4


def text_words(text: str) -> set[str]:
    """The lower-case words of ``text`` and the stems (marked ``*``) of the longer ones."""
    words = set(WORD.findall(text.lower()))
    return words | {f"{word[:STEM_CHARS]}*" for word in words if len(word) > STEM_CHARS}


@dataclass(frozen=True)
class Chain:
    """Words with a weight for each category, and the weights of bias and earlier categories."""

    categories: tuple[str, ...]
    words: dict[str, int]
    weights: np.ndarray  # words x categories
    links: list[np.ndarray]  # of each category: bias, then the earlier categories

    def probabilities(self, text: str) -> list[float]:
        """Probability of each category for ``text``, earlier ones first."""
        found = [self.words[w] for w in self.words.keys() & text_words(text)]
        sums = self.weights[found].sum(0)
        chances: list[float] = []
        for k, link in enumerate(self.links):
            chances.append(float(sigmoid(sums[k] + link @ np.array([1.0, *chances]))))
        return chances


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class Rows:
    """Training rows: the words of each (row and word numbers of every hit) and dense columns."""

    row: np.ndarray
    word: np.ndarray
    dense: np.ndarray
    n_words: int

    def subset(self, chosen: np.ndarray) -> Rows:
        hits = chosen[self.row]
        return Rows((np.cumsum(chosen) - 1)[self.row[hits]], self.word[hits], self.dense[chosen], self.n_words)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        sparse = np.bincount(self.row, weights[self.word], len(self.dense))
        return sparse + self.dense @ weights[self.n_words :]

    def gradient(self, error: np.ndarray) -> np.ndarray:
        return np.concatenate((np.bincount(self.word, error[self.row], self.n_words), self.dense.T @ error))


def fit(rows: Rows, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, by gradient steps scaled to each weight (Adam)."""
    weights = np.zeros(rows.n_words + rows.dense.shape[1])
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        slope = rows.gradient(sigmoid(rows.scores(weights)) - labels) / len(labels) + RIDGE * weights
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        weights -= STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights


def informative_words(rows: Rows, last: np.ndarray, most: int) -> np.ndarray:
    """The words whose presence tells most about the last category (largest chi-square), at most ``most``."""
    counts = np.bincount(rows.word, minlength=rows.n_words)
    among_last = np.bincount(rows.word, last[rows.row], rows.n_words)
    n, share = len(last), last.mean()
    expected = counts * share
    chi_square = (among_last - expected) ** 2 / (expected * (1 - share) * (1 - counts / (n + 1)) + 1e-9)
    chi_square[counts < LEAST_ROWS] = 0
    best = np.argsort(-chi_square, kind="stable")[:most]
    return best[chi_square[best] > 0]


def toxic_kinds(rows: Rows, toxic: np.ndarray) -> list[np.ndarray]:
    """Split toxic rows by what gives them away: for each kind, which rows belong to it.

    The first kind holds the word that tells most about toxicity; the next one
    the word that tells most about the toxic rows left over.
    """
    kinds, left = [], toxic.copy()
    for _ in range(KINDS):
        kind = np.zeros(len(toxic), bool)
        if left.any() and not left.all():
            # A word that is rarer among toxic rows than elsewhere gives nothing away.
            share = np.bincount(rows.word, left[rows.row], rows.n_words) / np.maximum(1, np.bincount(rows.word, minlength=rows.n_words))
            telling = [w for w in informative_words(rows, left.astype(float), 50) if share[w] > left.mean()]
            kind[rows.row[np.isin(rows.word, telling[:1])]] = True
        kinds.append(kind & left)
        left &= ~kind
    return kinds


def train(rows: Rows, names: list[str], labels: np.ndarray, categories: tuple[str, ...], most_words: int = 3000) -> Chain:
    """Fit a chain on the words of each row, named by ``names``, and 0/1 ``labels`` (rows x categories)."""
    chosen = informative_words(rows, labels[:, -1], most_words)
    number = np.full(rows.n_words, -1)
    number[chosen] = np.arange(len(chosen))
    hits = number[rows.word] >= 0
    row, word = rows.row[hits], number[rows.word[hits]]
    earlier = np.ones((len(labels), 1))
    fold = np.arange(len(labels)) % FOLDS
    weights, links = np.zeros((len(chosen), len(categories))), []
    for k in range(len(categories)):
        seen = Rows(row, word, earlier, len(chosen))
        fitted = fit(seen, labels[:, k])
        weights[:, k] = fitted[: len(chosen)]
        links.append(fitted[len(chosen) :])
        if k + 1 < len(categories):
            unseen = np.zeros(len(labels))
            for f in range(FOLDS):
                others = fold != f
                if others.any():
                    unseen[~others] = sigmoid(seen.subset(~others).scores(fit(seen.subset(others), labels[others, k])))
            earlier = np.column_stack((earlier, unseen))
    return Chain(categories, {names[w]: i for i, w in enumerate(chosen.tolist())}, weights, links)


def train_on_documents(documents: DataFrame, labels: DataFrame, max_rows: int = 8000, max_bytes: int = 20_000) -> Chain:
    """Fit kinds of toxic documents and then ``toxic`` on labelled documents.

    The labels say only whether a document is toxic; the kinds are found among
    those that are. At most ``max_rows`` labelled documents are used, chosen by
    a hash of their id, and none longer than ``max_bytes``; this bounds what
    reaches the driver. The model keeps the 3,000 words that tell most, so
    abuse that only rarer words show is missed. Rows with a null id or label
    are left out. Without any labelled rows no text is toxic.
    """
    known = labels.select("doc_id", "toxic").dropna()
    chosen = known.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    words = F.pandas_udf(lambda texts: texts.map(lambda text: sorted(text_words(text))), "array<string>")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.octet_length("text") <= max_bytes)
    texts = texts.join(F.broadcast(chosen), "doc_id")
    sample = texts.select("doc_id", "toxic", words("text").alias("words")).toArrow()
    if not sample.num_rows:
        silent = [np.array([-30.0, *[0.0] * k]) for k in range(len(CATEGORIES))]
        return Chain(CATEGORIES, {}, np.zeros((0, len(CATEGORIES))), silent)
    sample = sample.sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    toxic = sample["toxic"].to_numpy() > 0
    lists = sample["words"].combine_chunks()
    row = np.repeat(np.arange(len(toxic)), lists.value_lengths().to_numpy(zero_copy_only=False))
    found = lists.flatten().dictionary_encode()
    word, names = found.indices.to_numpy(), found.dictionary.to_pylist()
    rows = Rows(row, word, np.ones((len(toxic), 1)), len(names))
    return train(rows, names, np.column_stack((*toxic_kinds(rows, toxic), toxic)).astype(float), CATEGORIES)


def category_probabilities(text: Column, chain: Chain) -> Column:
    """Struct with the probability of each category of ``chain``; null counts as empty."""

    @F.pandas_udf(", ".join(f"{c} double" for c in chain.categories))
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(chain.probabilities, texts)), columns=chain.categories, dtype=float)

    return predict(F.coalesce(text, F.lit("")))


def score_toxicity(documents: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, the probability of each category, and ``rejected`` (the last one reaches ``threshold``).

    One row per input row, repeated rows included. Null and empty texts hold
    no words, so only the base rate speaks for them. Other columns are ignored.
    """
    scored = documents.select("doc_id", category_probabilities(F.col("text"), chain).alias("chances"))
    return scored.select("doc_id", "chances.*", (F.col(f"chances.{chain.categories[-1]}") >= threshold).alias("rejected"))


def without_toxic(documents: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """The rows of ``documents``, with all their columns, that are not toxic."""
    chances = category_probabilities(documents["text"], chain)
    return documents.where(chances[chain.categories[-1]] < threshold)

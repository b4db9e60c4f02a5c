"""Toxicity categories on held-out documents that the test makes up."""

import random

import numpy as np
import pytest

from facturo.llm import toxicity


@pytest.fixture(scope="module")
def rows():
    """Made-up documents; every fifth holds invented abuse: one of ten words or compounds of one stem."""
    rng = random.Random(8)
    plain = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    abuse = [*(f"vexo{w}" for w in "abcdefghij"), *(f"zzurg{w}" for w in plain[:60])]
    rows = []
    for i in range(1500):
        words = rng.choices(plain, k=rng.randint(5, 80))
        if i % 5 == 0:
            words[::7] = rng.choices(abuse, k=len(words[::7]))
            words += rng.choices(abuse, k=2)
        rows.append((i, " ".join(words).capitalize() + ".", int(i % 5 == 0)))
    return rows


@pytest.fixture(scope="module")
def chain(spark, rows):
    labels = spark.createDataFrame([(i, t, "x") for i, _, t in rows[:1000]] + [(None, 1, "x"), (3, None, "x")], "doc_id long, toxic int, text string")
    documents = spark.createDataFrame([(i, text) for i, text, _ in rows], "doc_id long, text string")
    return toxicity.train_on_documents(documents, labels)


def test_held_out_documents(spark, rows, chain):
    unseen = spark.createDataFrame([(i, text, "x") for i, text, _ in rows[1000:]], "doc_id long, text string, toxic string")
    got = {r.doc_id: r for r in toxicity.score_toxicity(unseen, chain).collect()}
    wrong = [i for i, _, toxic in rows[1000:] if got[i].rejected != bool(toxic)]
    assert len(got) == 500 and len(wrong) <= 10
    kept = toxicity.without_toxic(unseen, chain)
    assert kept.columns == unseen.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if not r.rejected}


def test_earlier_categories_reach_later_ones(chain):
    assert [len(link) for link in chain.links] == [1, 2, 3]
    assert chain.links[2][1] > 0


def word_rows(holds):
    row, word = np.nonzero(holds)
    return toxicity.Rows(row, word, np.ones((len(holds), 1)), holds.shape[1])


def test_later_models_see_predictions_for_unseen_rows():
    # Random labels can be learned by heart but not predicted, so they must not help the next model.
    rng = np.random.default_rng(4)
    labels = rng.random(90) < 0.5
    rows = word_rows(rng.random((90, 400)) < 0.2)
    chain = toxicity.train(rows, [str(w) for w in range(400)], np.column_stack((labels, labels)).astype(float), ("a", "b"))
    assert chain.links[1][1] < 0.5


def test_probabilities_follow_the_chain():
    """The probabilities equal those written out for each category in turn."""
    chain = toxicity.Chain(("a", "b"), {"bad": 0, "mean": 1}, np.array([[2.0, 0.5], [-1.0, 1.0]]), [np.array([-0.5]), np.array([0.25, 3.0])])
    first = 1 / (1 + np.exp(-(2.0 - 1.0 - 0.5)))
    second = 1 / (1 + np.exp(-(0.5 + 1.0 + 0.25 + 3.0 * first)))
    assert chain.probabilities("Bad, mean other") == pytest.approx([first, second])


def test_kinds_split_the_toxic_rows():
    holds = np.zeros((60, 4), bool)
    holds[:12, 0] = holds[12:20, 1] = holds[20:, 2] = holds[::2, 3] = True
    toxic = np.arange(60) < 22
    first, second = toxicity.toxic_kinds(word_rows(holds), toxic)
    assert np.flatnonzero(first).tolist() == list(range(12)) and np.flatnonzero(second).tolist() == list(range(12, 20))


def test_odd_documents_are_kept(spark, chain):
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "zz"), (4, "a " * 200_000), (4, "a")], "doc_id long, text string")
    assert [r.rejected for r in toxicity.score_toxicity(odd, chain).collect()] == [False] * 5


def test_without_labels_nothing_is_toxic(spark, rows):
    documents = spark.createDataFrame([(i, text) for i, text, _ in rows[:20]], "doc_id long, text string")
    chain = toxicity.train_on_documents(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.without_toxic(documents, chain).count() == 20
    assert toxicity.score_toxicity(documents.limit(0), chain).collect() == []

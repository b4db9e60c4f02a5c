"""Near duplicates by SimHash against a comparison of all pairs."""

import random

import pytest
import xxhash

from facturo.llm import simhash
from facturo.llm.components import connected_components


def all_components(nodes, links):
    """Smallest reachable node of each node, by plain search."""
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("seed", [1, 2])
def test_components_of_random_links(spark, seed):
    rng = random.Random(seed)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)]
    rows = spark.createDataFrame(links + [(None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(rows).collect()}
    expected = all_components({n for pair in links for n in pair}, links)
    assert got == {n: c for n, c in expected.items() if n != c}


def test_links_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 40)  # so that tiles are split here too
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(150)} | {0, 2**64 - 1, 1, 3, 7}
    for p in list(prints):
        for _ in range(3):
            p ^= 1 << rng.randrange(64)
            prints.add(p)
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    links = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    rows = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = [tuple(r) for r in simhash.links_within(rows, 2).collect()]
    assert all_components(signed, found) == all_components(signed, links)


def test_near_duplicates_of_odd_documents(spark):
    rng = random.Random(3)
    words = [f"Word{i}É" for i in range(50)]
    base = [" ".join(rng.choices(words, k=120)) for _ in range(6)]
    texts = [*base, *base, base[0] + " end", base[1].replace(" ", "\t\n"), None, "", " \n", "one", "ONE", "a b", "x " * 5000]
    rows = [(i, text, "extra") for i, text in enumerate(texts)] + [(0, texts[0], "extra")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = all_components(prints, links)
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in got) == sorted(
        (i, f"{prints[i]:016x}", expected[i]) for i, _, _ in rows
    )


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []

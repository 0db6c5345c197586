"""SimHash groups against a brute-force version."""

import itertools
import random

import numpy as np
import xxhash

from shelfwatch.llm import near_duplicates as nd
from shelfwatch.llm.components import connected_components


def plain_fingerprint(text, k=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(fingerprints, max_bits=4):
    group = {i: i for i in fingerprints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(fingerprints, 2):
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_bits and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_groups_match_brute_force(documents):
    draw = random.Random(3)
    base = [" ".join(draw.choices("lorem ipsum dolor sit amet Élan".split(), k=n)) for n in (5, 40, 400, 400)]
    texts = [None, "", " \t\n", "one", "one two THREE", "one two three", *base, *base]
    for _ in range(40):
        words = base[3].split()
        words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    got = {r.doc_id: r for r in nd.near_duplicate_groups(documents(*enumerate(texts))).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{f:016x}" for i, f in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == plain_components(prints)


def test_links_of_random_and_crowded_fingerprints(spark):
    draw = np.random.default_rng(1)
    centre = int(draw.integers(1 << 62))
    near = {centre ^ sum(1 << int(b) for b in draw.choice(64, draw.integers(0, 7), replace=False)) for _ in range(300)}
    prints = dict(enumerate([*near, *map(int, draw.integers(1 << 62, size=300))]))
    rows = [(f - (1 << 64) if f >> 63 else f, i) for i, f in prints.items()]
    links = nd.fingerprint_links(spark.createDataFrame(rows, "fp long, id long"), 4)
    assert links.count() < 20 * len(rows)  # a spanning set for each posting, not all pairs
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert {i: found.get(i, i) for i in prints} == plain_components(prints)


def test_any_four_positions_contain_an_indexed_triple():
    triples = nd.index_triples()
    assert len(triples) == 20
    assert all(any(set(t) <= set(four) for t in triples) for four in itertools.combinations(range(8), 4))


def test_long_path_is_one_component(spark):
    path = [(i, i + 1) for i in range(200)] + [(900, 901), (5, 5), (None, 3)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(201)} | {900: 900, 901: 900}


def test_empty_table(documents, spark):
    assert nd.near_duplicate_groups(documents((1, "a")).limit(0)).count() == 0

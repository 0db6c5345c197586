"""Hard negatives against a brute-force version, and exact products by remainders."""

import numpy as np
import pytest

from shelfwatch.llm import hard_negatives as hn


@pytest.mark.parametrize("width, size", [(1, 3), (64, 200), (64, 1 << 26), (2500, 1 << 12), (3, 1 << 29)])
def test_products_by_remainders_are_exact(width, size):
    draw = np.random.default_rng(width)
    a, b = draw.integers(-size, size, (9, width)), draw.integers(-size, size, (11, width))
    a[0], b[0], b[1] = size, size, -size
    left, right = hn.common_residues(a, b)
    expected = [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]
    assert left.products(slice(None), right, slice(None)).tolist() == expected
    largest = max(abs(s) for row in expected for s in row)
    assert 2 * largest < np.prod([float(p) for p in left.primes])


def test_scores_past_64_bits_are_an_error():
    with pytest.raises(ValueError, match="too long"):
        hn.common_residues(np.full((1, 4), 1 << 31), np.full((1, 4), 1 << 31))


def plain_negatives(rows, anchor_ids):
    """``rows`` has the label and vector of each id."""
    found = []
    for a in anchor_ids:
        label, own = rows[a]
        scored = sorted((-int(own @ v), i, other) for i, (other, v) in rows.items() if i != a)
        for positive, i, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
            found += [(a, i, rank, j, -positive, -score) for rank, (score, j, _) in enumerate(inside, 1)]
    return sorted(found)


@pytest.mark.parametrize("cell_rows", [1 << 16, 90])
def test_negatives_match_brute_force(spark, monkeypatch, cell_rows):
    for name in ("CANDIDATES", "ANCHORS"):
        monkeypatch.setattr(hn, name, cell_rows)
    monkeypatch.setattr(hn, "TILE", 1000)
    draw = np.random.default_rng(5)
    vectors = draw.normal(0.1, 0.3, (400, 8)).astype(np.float32)
    vectors[50:120] = vectors[50]  # ties
    labels = draw.integers(0, 4, 400)
    table = [(i, int(labels[i]), [float(x) for x in vectors[i]]) for i in range(400)]
    odd = [(500, 1, None), (501, None, [1.0] * 8), (502, 1, [1.0, None]), (503, 1, [float("nan")]), (504, 1, [float("inf")]), (None, 1, [1.0])]
    df = spark.createDataFrame([*table, *table[:30], *odd, (506, 9, [0.5] * 8)], "vec_id long, label int, embedding array<float>")
    rows = {i: (int(labels[i]), np.floor(vectors[i].astype(float) * 256).astype(np.int64)) for i in range(400)}
    rows[506] = (9, np.full(8, 128))  # the only one of its label
    anchors = df.vec_id % 20 == 0
    got = hn.mine_hard_negatives(df.withColumn("rank", df.label), anchors)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, range(0, 400, 20))
    assert hn.mine_hard_negatives(df.limit(0), anchors).count() == 0

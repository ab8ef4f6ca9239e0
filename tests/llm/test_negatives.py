"""Hard negatives against a plain search over made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np

from groundhum.llm import negatives

VECTORS = "vec_id long, embedding array<double>, label int, size int, block string"  # two columns that the operator uses itself


def _vectors() -> list[tuple]:
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.3) for c in rng.choice(centres)], rng.randrange(3)) for i in range(400)]
    rows += [(400 + i, list(rows[7][1]), i % 3) for i in range(60)]  # many ties
    rows += [(500, None, 1), (501, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (502, [math.nan] * 6, 1), (503, [math.inf] * 6, 1),
             (504, rows[3][1], None), (None, rows[3][1], 1), (510, [0.0] * 6, 2), (520, [], 1), (530, [3.0, 1.0], 1),
             (531, [2.0, 1.0], 1), (532, [1.0, 1.0], 2), (540, [1e30] * 6, 0), (20, list(rows[20][1]), rows[20][2])]
    return [(*r, 1, "b") for r in rows]


def _plain(rows, is_anchor):
    good = {i: (np.clip(np.floor(256 * np.array(v, float)), -2**24, 2**24).astype(int).tolist(), label) for i, v, label, *_ in rows
            if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (va, la) in good.items():
        if not is_anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(va, v)), i) for i, (v, _) in good.items() if i != a and len(v) == len(va))
        for ps, p in [(s, i) for s, i in scores if good[i][1] == la][:5]:
            fits = [(s, i) for s, i in scores if good[i][1] != la and 30 * -ps <= 100 * -s <= 90 * -ps][:10]
            out += [(a, p, k + 1, i, -ps, -s) for k, (s, i) in enumerate(fits)]
    return out


def test_negatives_match_a_plain_search(spark):
    rows = _vectors()
    table = spark.createDataFrame(rows, VECTORS).repartition(3)
    got = [tuple(r) for r in negatives.mine(table, table.vec_id % 10 == 0).collect()]
    want = _plain(rows, lambda i: i % 10 == 0)
    assert len(want) > 1_000 and sorted(got) == sorted(want)
    assert negatives.mine(table.limit(0), table.vec_id % 10 == 0).count() == 0


def test_windows_out_of_range_are_not_scored():
    import pyarrow as pa
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((8, 32))
    near = np.arange(8_000) % 8
    vectors = centres[near] + 0.05 * rng.standard_normal((8_000, 32))
    table = pa.table({"vec_id": pa.array(np.arange(8_000)), "label": pa.array(near // 8),
                      "embedding": pa.array(list(vectors), pa.list_(pa.float64()))})
    block = negatives.Block(negatives.build_index((pa.scalar(32), pa.scalar(0)), table).to_pylist()[0])
    anchor = np.floor(256 * centres[:1]).astype(np.int32)
    low, high = block.bounds(anchor)
    scores = anchor[0].astype(int) @ block.vectors.astype(int).T
    for w, (a, b) in enumerate(zip(block.firsts[:-1], block.firsts[1:])):
        assert low[0, w] <= scores[a:b].min() and scores[a:b].max() <= high[0, w]
    best = negatives.Best(10, np.full((1, 1), -np.inf))
    block.search(anchor, np.arange(len(block.firsts) - 1), best, np.full((1, 1), np.inf), lambda anchor, at: at >= 0)
    assert sorted(best.scores) == sorted(scores)[-10:]
    assert block.scored <= 8_000 * 5 // 8

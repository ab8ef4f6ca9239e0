"""The recurrent model: gradients, carried state, counts and held-out quality, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from groundhum.llm import likelihood, recurrent


def _weights(rng):
    w = recurrent.start_weights(rng.integers(1, 50, recurrent.UNITS).astype(float))
    return {name: (v + rng.standard_normal(v.shape) * 0.2).astype(np.float32) for name, v in w.items()}


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    w, state = _weights(rng), rng.standard_normal((6, recurrent.HIDDEN)).astype(np.float32)
    inputs, targets = rng.integers(0, 40, (2, 5, 6))
    w = {name: v.astype(np.float64) for name, v in w.items()}
    _, g, _ = recurrent.gradients(w, inputs, targets, state, stop=3)
    for name, value in w.items():
        at = np.unravel_index(np.argmax(np.abs(g[name])), value.shape)
        losses = []
        for step in (1e-2, -1e-2):
            moved = {**w, name: value.copy()}
            moved[name][at] += step
            losses.append(recurrent.gradients(moved, inputs, targets, state, stop=3)[0])
        assert (losses[0] - losses[1]) / 2e-2 == pytest.approx(g[name][at], rel=2e-2), name


def test_state_is_carried_over_the_whole_document():
    rng = np.random.default_rng(1)
    w, stop = _weights(rng), 7
    docs = [np.append(rng.integers(8, 90, n), stop).astype(np.int16) for n in (0, 100, 3, 33, 31)]
    firsts = np.concatenate(([0], np.cumsum([len(d) for d in docs])))
    got = recurrent.score_documents(w, np.concatenate(docs), firsts, stop, together=2)
    for doc, value in zip(docs, got):
        states = recurrent.run_window(w, np.concatenate(([stop], doc[:-1]))[:, None], np.zeros((1, recurrent.HIDDEN), np.float32), stop)
        assert value == pytest.approx(recurrent.log_probabilities(w, states[:, 0], doc.astype(int)).sum(), rel=1e-4)


def test_network_learns_from_every_training_document(spark):
    # each made-up document repeats a unit that no other one has
    documents, stop = 50, 511
    units = np.array([[i] * 20 + [stop] for i in range(documents)], np.int16)
    row = ([i != 7 for i in range(documents)], (np.arange(documents + 1) * 21).tobytes(), units.tobytes())
    sequences = spark.createDataFrame([row] * 3, "counted array<boolean>, firsts binary, units binary").coalesce(1)
    totals = np.bincount(units.ravel(), minlength=recurrent.UNITS)
    counts = likelihood.Counts(units.size, documents + 1, documents, 0, 0.5, totals, stop, 510)
    learned = likelihood.train(sequences, counts, least_tokens=1)["input_new"]
    changed = (learned != recurrent.start_weights(totals)["input_new"]).any(axis=1)
    assert np.flatnonzero(~changed[:documents]).tolist() == [7]


def _texts():
    rng = random.Random(2)
    tongues = [[a + b for a in "bdfg" for b in ("a", "i", "ou")], [a + b for a in "klmn" for b in ("e", "o", "ar")]]
    return [(i, " ".join(rng.choice(tongue) for _ in range(rng.randint(20, 90)))) for i in range(600)
            for tongue in [tongues[i % 2]]] + [(600, None), (601, ""), (602, "Never SEEN"), (603, "ba " * 5_000), (603, "ba"), (None, "ba")]


def test_held_out_text_is_likelier_than_by_counts(spark):
    docs = spark.createDataFrame(_texts(), "doc_id long, text string").withColumn("lang", F.lit("x")).withColumn("total", F.lit(1))
    rows = likelihood.log_likelihoods(docs.repartition(2), F.col("doc_id") % 3 == 2).collect()
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for i, t in _texts()}
    count = Counter()
    for i, t in _texts():
        if i is None or i % 3 != 2:
            count.update([*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None])
    n = sum(count.values())
    assert len(rows) == len(_texts())
    for r in rows:
        if r.doc_id != 603:
            words = tokens[r.doc_id]
            assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
                r.doc_id is not None and r.doc_id % 3 == 2, len(words), sum(count[w] > 0 for w in words), n)
            assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (n + len(count) + 1)) for w in words))
    held = [r for r in rows if r.held_out and r.n_tokens > 5]
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert gain > 0.2  # knowing which of the two languages goes on is worth log10(2)


def test_tables_without_training_text(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = likelihood.log_likelihoods(docs, F.lit(True)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows} == {(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)}
    assert all(math.isfinite(r.score) for r in rows)
    assert likelihood.log_likelihoods(docs.limit(0), F.lit(False)).count() == 0

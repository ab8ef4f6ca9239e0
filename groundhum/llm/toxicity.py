"""Toxic documents, by non-negative positive-unlabelled learning.

Known toxic documents are the positive examples; all other text is unlabelled,
since nobody has read most of it.  A linear model over groups of five bytes is
trained with the risk estimator

    prior * loss(positive as toxic)
      + max(0, loss(unlabelled as clean) - prior * loss(positive as clean))

which corrects for the toxic share ``prior`` hidden in the unlabelled text and
never lets that part turn negative.  A penalty keeps most weights at zero, so
the score of a long document is not the sum of many small errors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundhum.llm.words import blocks, lower_ascii, text_bytes
from groundhum.sources.tables import table

BITS = 20
GROUP = 5


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature number of each group of five bytes, and the number of groups before each row.

    A to Z count as a to z, and white space and ASCII punctuation as a space.
    """
    data, offsets = text_bytes(column)
    data = lower_ascii(data)
    letters = (data >= 97) & (data <= 122) | (data >= 128)
    padded = np.insert(np.where(letters, data, np.uint8(32)), np.repeat(offsets, 2), np.uint8(32)).astype(np.uint64)
    groups = np.zeros(len(padded) - GROUP + 1 if len(padded) >= GROUP else 0, np.uint64)
    for i in range(GROUP if len(groups) else 0):
        groups |= padded[i: i + len(groups)] << np.uint64(8 * i)
    numbers = ((groups * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int32)
    return numbers, np.minimum(offsets + 2 * np.arange(len(offsets)), len(numbers))


def _distinct(numbers: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature once per row: rows and features."""
    keys = np.unique(row.astype(np.int64) << BITS | numbers)
    return keys >> BITS, keys & ((1 << BITS) - 1)


def example_features(examples: DataFrame) -> DataFrame:
    """The distinct features of each example as packed 32-bit numbers; other columns than ``text`` pass through."""
    schema = ", ".join(f"{n} {t}" for n, t in examples.drop("text").dtypes) + ", features binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            numbers, firsts = features(batch["text"])
            packed = [np.unique(numbers[a:b]).astype(np.int32).tobytes() for a, b in zip(firsts[:-1], firsts[1:])]
            rest = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([batch[c] for c in rest] + [pa.array(packed, pa.binary())],
                                             [*rest, "features"])

    return examples.mapInArrow(run, schema)


def fit(positive: list[bytes], unlabelled: list[bytes], prior: float, steps: int = 150, rate: float = 0.1,
        penalty: float = 2e-4, least: int = 3) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk.

    A feature gets a weight only if ``least`` positive examples have it and
    toxic text explains two fifths of its occurrences, judged by the prior and
    by its rates in both sets, the first less a standard error.  Without positive or unlabelled examples every
    weight is zero and the bias follows the prior.
    """
    weights = np.zeros(1 << BITS, np.float32)
    start = float(np.log(prior / (1 - prior)))
    if not positive or not unlabelled:
        return weights, start
    rows = [np.frombuffer(x, np.int32) for x in (*positive, *unlabelled)]
    seen, everywhere = (np.bincount(np.concatenate(part), minlength=1 << BITS)
                        for part in (rows[: len(positive)], rows[len(positive):]))
    surely = np.maximum(0, seen - np.sqrt(seen))
    toxic_share = prior * (surely / len(positive)) / ((everywhere + 1) / len(unlabelled))
    used = np.flatnonzero((seen >= least) & (toxic_share >= 0.4))
    place = np.full(1 << BITS, -1, np.int32)
    place[used] = np.arange(len(used))
    rows = [r[r >= 0] for r in (place[r] for r in rows)]
    column, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    is_positive = np.arange(len(rows)) < len(positive)
    w, b = np.zeros(len(used)), start
    first, second, moved, moved2 = np.zeros(len(used)), np.zeros(len(used)), 0.0, 0.0
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[column], len(rows)) + b, -30, 30)))
        clean = np.log1p(-np.minimum(p, 1 - 1e-12))
        hidden = -clean[~is_positive].mean() + prior * clean[is_positive].mean()
        slope = np.where(is_positive, -prior * (1 - p) / len(positive), 0.0)
        if hidden >= 0:
            slope += np.where(is_positive, -prior * p / len(positive), p / len(unlabelled))
        g, gb = np.bincount(column, slope[row], len(used)), slope.sum()
        first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
        moved, moved2 = 0.9 * moved + 0.1 * gb, 0.99 * moved2 + 0.01 * gb * gb
        scale = rate / (np.sqrt(second / (1 - 0.99**step)) + 1e-4)
        w = w - scale * first / (1 - 0.9**step)
        w = np.sign(w) * np.maximum(0, np.abs(w) - scale * penalty)
        b -= rate * moved / (1 - 0.9**step) / (np.sqrt(moved2 / (1 - 0.99**step)) + 1e-4)
    weights[used] = w
    return weights, b


def train(docs: DataFrame, labels: DataFrame, max_positive: int = 2_000, max_unlabelled: int = 8_000
          ) -> tuple[np.ndarray, float]:
    """A model from ``labels`` (doc_id, toxic) and the texts of ``docs`` (doc_id, text).

    Only this training sample is bounded: at most ``max_positive`` documents
    labelled toxic and ``max_unlabelled`` of all documents, picked by a hash of the id.
    The prior is the toxic share of all labels.
    """
    counts = labels.agg(F.sum((F.col("toxic") == 1).cast("long")), F.count("toxic")).first()
    prior = min(0.5, max(0.001, (counts[0] or 0) / max(1, counts[1])))
    order = F.xxhash64("doc_id")
    toxic = labels.where("toxic = 1").select("doc_id").distinct().orderBy(order, "doc_id").limit(max_positive)
    others = docs.select("doc_id").orderBy(order, "doc_id").limit(max_unlabelled)
    chosen = toxic.withColumn("positive", F.lit(True)).unionByName(others.withColumn("positive", F.lit(False)))
    found = example_features(docs.join(F.broadcast(chosen), "doc_id").select("positive", "text")).toArrow()
    picked = found["positive"].to_pylist()
    packed = found["features"].to_pylist()
    return fit([x for x, p in zip(packed, picked) if p], [x for x, p in zip(packed, picked) if not p], prior)


def _scorer(model: tuple[np.ndarray, float]):
    """A function from an Arrow text column to its scores; only weights other than zero travel to the tasks."""
    weights, bias = model
    used = np.flatnonzero(weights)
    values = weights[used]

    def scores(column: pa.Array) -> np.ndarray:
        every = np.zeros(1 << BITS, np.float32)
        every[used] = values
        numbers, firsts = features(column)
        hits = np.flatnonzero(every[numbers])
        row, number = _distinct(numbers[hits], np.searchsorted(firsts, hits, side="right") - 1)
        return 1 / (1 + np.exp(-np.clip(np.bincount(row, every[number], len(column)) + bias, -30, 30)))

    return scores


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """doc_id and score, from 0 to 1 and higher for toxic, of every row's whole text (null: empty)."""
    scores = _scorer(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores(batch["text"]))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: tuple[np.ndarray, float], limit: float = 0.5) -> DataFrame:
    """The rows that score below ``limit``, with all their columns."""
    scores = _scorer(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            yield batch.filter(pa.array(scores(batch["text"]) < limit))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the ``documents`` table; a fifth of the ids, by CRC-32, is held out of the training."""
    docs, labels = table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs.where(~held_out), labels.where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Log-likelihood of whole documents under a recurrent language model trained on the corpus.

A word's probability is that of its unit, which the network predicts from all
words before, times its share of the unit's words.  The most frequent words have
units of their own, the others share one by their last two letters.  Words seen
once or never share a unit too: that words are new is as predictable as others.  All words
never seen count as one word, here as in the scores by counts alone.
Counts cover every training document.  The network is trained where the documents
lie: each task learns from its own, and the weights are averaged after each round.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundhum.llm import recurrent
from groundhum.llm.exchange import unpack_planes
from groundhum.llm.memory import give_back
from groundhum.llm.vocabulary import numbered_words, word_blocks
from groundhum.session import stored
from groundhum.sources.tables import table

WORD_BREAKS = b" \t\n\v\f\r"
ENDINGS = 190
OWN_UNIT = recurrent.UNITS - ENDINGS - 2  # words with a unit of their own, at most
SEQUENCES = ("doc_ids array<long>, counted array<boolean>, n_known array<long>, base array<double>, inside array<double>, "
             "firsts binary, units binary")
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


class Counts(NamedTuple):
    """What the counts of all training documents say, apart from the single words."""

    tokens: int
    distinct: int
    ends: int
    once: int
    new_share: float  # of a word seen once at most: how often it was never seen
    unit_counts: np.ndarray
    stop: int
    new: int


def count_units(words: DataFrame, documents: int) -> tuple[Counts, DataFrame]:
    """Totals of the corpus, and for each word of each block its count, unit and the unit's count.

    A word gets its own unit only if it makes up a 20,000th of the text, so the
    list fetched for that is short at any size.
    """
    each = words.where("leads")
    n, distinct, once, twice = (int(x or 0) for x in each.agg(
        F.sum("total"), F.count_if(F.col("total") > 0), F.count_if(F.col("total") == 1),
        F.count_if(F.col("total") == 2)).first())
    n, distinct = n + documents, distinct + (documents > 0)
    frequent = each.where((F.col("total") > 1) & (F.col("total") * 20_000 >= n)).orderBy(F.desc("total"), "word").limit(
        OWN_UNIT).select("word", "total").collect()
    spark = words.sparkSession
    own = spark.createDataFrame([(r.word, i) for i, r in enumerate(frequent)], "word string, own int")
    ending = F.pmod(F.xxhash64(F.right("word", F.lit(2))), F.lit(ENDINGS)).cast("int") + OWN_UNIT
    kind = F.when(F.col("total") > 1, F.coalesce("own", ending)).otherwise(F.lit(recurrent.UNITS - 2))
    placed = words.join(F.broadcast(own), "word", "left").withColumn("kind", kind)
    by_kind = np.zeros(recurrent.UNITS)
    for r in placed.where("leads").groupBy("kind").agg(F.sum("total").alias("n")).collect():
        by_kind[r.kind] = r.n
    by_kind[-1] = documents
    order = np.argsort(-by_kind, kind="stable")  # classes hold units of similar frequency
    unit = np.empty(recurrent.UNITS, int)
    unit[order] = np.arange(recurrent.UNITS)
    units = spark.createDataFrame([(i, int(unit[i]), int(by_kind[i])) for i in range(recurrent.UNITS)],
                                  "kind int, unit int, unit_total long")
    counts = Counts(n, distinct, documents, once, 1 - (2 * twice + 1) / (2 * twice + once + 2), by_kind[order], int(unit[-1]),
                    int(unit[-2]))
    return counts, placed.join(F.broadcast(units), "kind").select("block", "at", "total", "unit", "unit_total")


def unit_sequences(encoded: DataFrame, placed: DataFrame, counts: Counts) -> DataFrame:
    """Each block's documents as units, with the parts of their scores that need no network."""
    def run(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        at = right["at"].to_numpy()
        size = int(at.max(initial=-1)) + 1
        total, unit, unit_total = np.zeros(size, np.int64), np.zeros(size, np.int16), np.ones(size, np.int64)
        total[at], unit[at], unit_total[at] = (right[c].to_numpy() for c in ("total", "unit", "unit_total"))
        add_one = np.log10((total + 1) / (counts.tokens + counts.distinct + 1))
        share = np.where(unit != counts.new, total / np.maximum(unit_total, 1),
                         np.where(total == 1, (1 - counts.new_share) / max(1, counts.once), counts.new_share))
        share = np.log10(np.maximum(share, 1e-300))
        rows = []
        for row in left.to_pylist():
            firsts = np.frombuffer(row["firsts"], np.int64)
            tokens = unpack_planes(row["tokens"], np.int32) if row["tokens"] else np.zeros(0, np.int32)
            doc, n = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts)), len(firsts) - 1
            end = np.log10((counts.ends + 1) / (counts.tokens + counts.distinct + 1))
            rows.append((row["doc_ids"], row["counted"],
                         np.bincount(doc, total[tokens] > 0, n).astype(np.int64) + (counts.ends > 0),
                         np.bincount(doc, add_one[tokens], n) + end, np.bincount(doc, share[tokens], n),
                         (firsts + np.arange(n + 1)).tobytes(),
                         np.insert(unit[tokens], firsts[1:], np.int16(counts.stop)).tobytes()))
        give_back()
        types = [pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.list_(pa.float64()),
                 pa.list_(pa.float64()), pa.binary(), pa.binary()]
        return pa.table([pa.array(list(c), t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types],
                        [c.split()[0] for c in SEQUENCES.split(", ")])

    return (encoded.select("block", "doc_ids", "counted", "firsts", "tokens").groupBy("block")
            .cogroup(placed.groupBy("block")).applyInArrow(run, SEQUENCES))


def _packed(w: recurrent.Weights, factor: float = 1.0) -> bytes:
    return np.concatenate([v.ravel() for v in w.values()]).astype(np.float64).__mul__(factor).tobytes()


def _unpacked(flat: np.ndarray, like: recurrent.Weights) -> recurrent.Weights:
    cuts = np.cumsum([v.size for v in like.values()])[:-1]
    return {name: part.reshape(v.shape).astype(np.float32) for (name, v), part in zip(like.items(), np.split(flat, cuts))}


def train(sequences: DataFrame, counts: Counts, rounds: int = 4, share: float = 1 / 16, least_tokens: int = 2_000_000
          ) -> recurrent.Weights:
    """Weights learned from the documents marked ``counted``.

    In each round every task goes once over other documents, a ``share`` of its
    own, or as many as make ``least_tokens`` in a small corpus.  There are as many
    rounds as it takes to learn from every document, ``rounds`` at least.  Tasks
    weigh by what they learned from; sums are made in a few tasks before they
    reach the driver, whose part stays at a few megabytes.
    """
    every = max(1, int(1 / max(share, min(1.0, least_tokens / max(1, counts.tokens)))))
    w = recurrent.start_weights(counts.unit_counts)

    rounds = max(rounds, every)
    for number in range(rounds):
        def learn(batches: Iterator[pa.RecordBatch], w=w, number=number) -> Iterator[pa.RecordBatch]:
            trainer, learned = recurrent.Trainer(w, counts.stop, rate=0.02 / (1 + 4 * number / rounds)), 0
            rest = np.zeros(0, np.int16)
            for batch in batches:
                for row in batch.to_pylist():
                    firsts, units = np.frombuffer(row["firsts"], np.int64), np.frombuffer(row["units"], np.int16)
                    chosen = np.array(row["counted"], bool) & ((np.arange(len(firsts) - 1) + number) % every == 0)
                    sequence = units[np.repeat(chosen, np.diff(firsts))]
                    rest = trainer.learn(np.concatenate((rest, sequence)))
                    learned += len(sequence)
            while len(rest):
                rest = trainer.learn(rest)
            if learned:
                yield pa.RecordBatch.from_arrays([pa.array([float(learned)]), pa.array([_packed(trainer.w, learned)])],
                                                 ["n", "weights"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n, total = 0.0, 0.0
            for batch in batches:
                for row in batch.to_pylist():
                    n, total = n + row["n"], total + np.frombuffer(row["weights"])
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.tobytes()])], ["n", "weights"])

        learned = sequences.select("counted", "firsts", "units").mapInArrow(learn, "n double, weights binary")
        sums = learned.repartition(8).mapInArrow(add, "n double, weights binary").collect()
        if sums:
            w = _unpacked(sum(np.frombuffer(r.weights) for r in sums) / sum(r.n for r in sums), w)
    return w


def score(sequences: DataFrame, counts: Counts, w: recurrent.Weights, pool_units: int = 6_000_000) -> DataFrame:
    """One row per document with its log10 probabilities."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool, held = [], 0

        def scored() -> Iterator[pa.RecordBatch]:
            column = lambda name: np.concatenate([np.asarray(r[name]) for r in pool])
            lengths = np.concatenate([np.diff(np.frombuffer(r["firsts"], np.int64)) for r in pool])
            units = np.concatenate([np.frombuffer(r["units"], np.int16) for r in pool])
            model = recurrent.score_documents(w, units, np.concatenate(([0], np.cumsum(lengths))), counts.stop)
            yield pa.RecordBatch.from_arrays(
                [pa.array([d for r in pool for d in r["doc_ids"]], pa.int64()), pa.array(~column("counted")), pa.array(lengths),
                 pa.array(column("n_known")), pa.array(np.full(len(lengths), counts.tokens, np.int64)), pa.array(column("base")),
                 pa.array(model / np.log(10) + column("inside"))],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

        for batch in batches:
            for i in range(batch.num_rows):
                pool += batch.slice(i, 1).to_pylist()
                held += len(pool[-1]["units"]) // 2
                if held >= pool_units:
                    yield from scored()
                    pool, held = [], 0
        if pool:
            yield from scored()
        pool = []
        give_back()

    return sequences.mapInArrow(run, SCORES)


def log_likelihoods(docs: DataFrame, held_out) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text) under a model of the rows that are not ``held_out``.

    Tokens are words in lower case (A to Z only) and one end per document.
    ``base_score`` is that of add-one counts alone.  A null text is empty, a null
    ``held_out`` is false, and repeated rows count and are scored one by one.  An
    empty table gives no rows; with everything held out all words are new.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.lit("").alias("lang"), "text",
                        (~F.coalesce(held_out, F.lit(False))).alias("counted"))
    encoded = stored(word_blocks(texts, WORD_BREAKS), "likelihood-blocks")
    ends = encoded.agg(F.sum(F.size(F.filter("counted", lambda c: c)))).first()[0] or 0
    words = stored(numbered_words(encoded).select("block", "at", "word", "total", "leads"), "likelihood-words")
    counts, placed = count_units(words, int(ends))
    sequences = stored(unit_sequences(encoded, placed, counts), "likelihood-units")
    return score(sequences, counts, train(sequences, counts))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the ``documents`` table; a seventh of the ids, by CRC-32, is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return log_likelihoods(table(spark, root, "documents"), held_out)

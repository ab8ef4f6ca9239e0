"""Phrases whose words stand together more often than their parts suggest.

Each word leads one window of the longest length, padded where its piece of
text ends; only these windows are counted.  Shorter phrases are prefixes of
windows, so a ROLLUP sums their counts.  A phrase cannot be more frequent than
its words or its prefix, so words and prefixes below the least frequency are
dropped before anything longer is counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundhum.llm.exchange import PACKED, Sender, meet, parts_of, unpack_planes
from groundhum.llm.vocabulary import PIECE_END, numbered_words, word_blocks
from groundhum.session import stored
from groundhum.sources.tables import table

PIECE_BREAKS = b".,;:!?\n\v\f\r"
WORD_BREAKS = b" \t"
ODD, ODD_INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)


def _scatter(pairs: np.ndarray) -> np.ndarray:
    """Spreads pairs of word numbers over all 64 bits; :func:`_gather` undoes it."""
    x = pairs * np.uint64(ODD)
    return (x ^ (x >> np.uint64(32))) * np.uint64(ODD)


def _gather(keys: np.ndarray) -> np.ndarray:
    x = keys * np.uint64(ODD_INVERSE)
    return (x ^ (x >> np.uint64(32))) * np.uint64(ODD_INVERSE)


def _count(*columns: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct rows of ``columns`` (sorted by the last, then the others) with their summed weights."""
    order = np.lexsort(columns)
    columns = tuple(c[order] for c in columns)
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    first = np.flatnonzero(new)
    return (*(c[first] for c in columns), np.add.reduceat(weights[order], first) if len(first) else weights[:0])


def windows(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first two words of every window as one key, and its third word or 0; 0 in ``numbers`` ends a piece."""
    padded = np.concatenate((numbers, np.zeros(2, np.uint64)))
    lead, second, third = padded[:-2], padded[1:-1], padded[2:]
    pair = (lead > 0) & (second > 0)  # a lone word has no phrase to count
    return (lead[pair] << np.uint64(32)) | second[pair], third[pair].astype(np.uint32)


def phrase_counts(encoded: DataFrame, known: DataFrame, least: int) -> DataFrame:
    """Counts of windows by ``pair`` (numbers of the first two words) and ``third`` word (0: none or not frequent).

    Pairs below ``least`` are left out; of the others every occurrence is in some row.
    """
    parts = parts_of(encoded)

    def send(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        sender = Sender(parts, ["third", "n"], pool=2**62)
        at, number = right["at"].to_numpy(), right["number"].to_numpy()
        for packed in left["tokens"].to_pylist():
            tokens = unpack_planes(packed, np.int32) if packed else np.zeros(0, np.int32)
            numbers = np.zeros(max(int(tokens.max(initial=0)), int(at.max(initial=0))) + 2, np.uint64)
            numbers[at] = number + 1
            numbers[PIECE_END] = 0
            pair, third = windows(numbers[tokens])
            third, pair, n = _count(third, pair, weights=np.ones(len(pair), np.uint32))
            list(sender.add(_scatter(pair), third, n.astype(np.uint32)))
        sent = list(sender.flush())
        return pa.Table.from_batches(sent) if sent else pa.schema(
            [("part", pa.int32()), ("keys", pa.binary()), ("third", pa.binary()), ("n", pa.binary())]).empty_table()

    def receive(keys: np.ndarray, third: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        third, keys, n = _count(third, keys, weights=n.astype(np.int64))
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)])
        total = np.add.reduceat(n, first) if len(first) else n
        size = np.diff(np.append(first, len(keys)))
        frequent = np.repeat(total >= least, size)
        third = np.where(n >= least, third, np.uint32(0))[frequent]
        keys, n = keys[frequent], n[frequent]
        third, keys, n = _count(third, keys, weights=n)
        for i in range(0, len(keys), 50_000):
            part = slice(i, i + 50_000)
            yield pa.RecordBatch.from_arrays([pa.array(_gather(keys[part]).astype(np.int64)), pa.array(third[part].astype(np.int64)),
                                              pa.array(n[part])], ["pair", "third", "n"])

    sent = (encoded.select("block", "tokens").groupBy("block").cogroup(known.select("block", "at", "number").groupBy("block"))
            .applyInArrow(send, PACKED.format("third binary, n binary")))
    return meet(sent, {"keys": np.uint64, "third": np.uint32, "n": np.uint32}, receive, "pair long, third long, n long")


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a^2 / (left right)); decimals hold the products exactly."""
    exact = lambda c: c.cast("decimal(12,0)")
    return F.call_function("div", exact(a) * exact(a) * F.lit(1_000_000).cast("decimal(7,0)"), exact(left) * exact(right))


def mine(docs: DataFrame, least: int = 10, most: int = 2_000, covered_percent: int = 50) -> DataFrame:
    """The ``most`` strongest phrases of two and three words in each language of ``docs`` (lang, text).

    A phrase needs ``least`` occurrences.  Its score compares it with the two
    parts of its weakest cut.  A phrase inside a longer one that makes up
    ``covered_percent`` of its occurrences is left out.  A null language is
    ``und``, a null text is empty, repeated rows count again; an empty table gives
    no rows.  Columns: lang, rank, phrase, a, l, r, n, score.
    """
    texts = docs.select(F.lit(None).cast("long").alias("doc_id"), F.coalesce("lang", F.lit("und")).alias("lang"), "text",
                        F.lit(True).alias("counted"))
    encoded = stored(word_blocks(texts, WORD_BREAKS, PIECE_BREAKS), "phrase-blocks")
    sizes = encoded.select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda s, c: s + c).alias("n")).groupBy(
        "lang").agg(F.sum("n").alias("n"))
    known = stored(numbered_words(encoded).where(F.col("total") >= least), "phrase-words")
    words = known.groupBy((F.col("number") + 1).alias("number")).agg(
        F.first("lang").alias("lang"), F.first("word").alias("word"), F.first("total").alias("f"))
    counted = stored(phrase_counts(encoded, known, least), "phrase-counts")

    level = F.grouping_id()
    sums = counted.rollup("pair", "third").agg(F.sum("n").alias("a"), level.alias("level")).where("level < 2")
    sums = stored(sums.where("level = 1 or third > 0"), "phrase-sums")
    pairs, triples = sums.where("level = 1").select("pair", "a"), sums.where("level = 0").select("pair", "third", "a")
    lead, second = F.shiftrightunsigned("pair", 32), F.col("pair").bitwiseAND(F.lit(2**32 - 1))
    rest = F.shiftleft(second, 32).bitwiseOR(F.col("third"))

    word = lambda name: words.select(F.col("number").alias(name), F.col("word").alias(f"{name}_word"), F.col("f").alias(f"{name}_f"))
    part = lambda name: pairs.select(F.col("pair").alias(name), F.col("a").alias(f"{name}_f"))
    langs = words.select(F.col("number").alias("w1"), "lang")
    covering = triples.select("pair", "a").unionByName(triples.select(rest.alias("pair"), "a")).groupBy("pair").agg(
        F.max("a").alias("longer"))
    two = (pairs.join(covering, "pair", "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
        .select(lead.alias("w1"), second.alias("w2"), "a").join(word("w1"), "w1").join(word("w2"), "w2")
        .select("w1", F.concat_ws(" ", "w1_word", "w2_word").alias("phrase"), "a", F.col("w1_f").alias("l"),
                F.col("w2_f").alias("r"), _score(F.col("a"), F.col("w1_f"), F.col("w2_f")).alias("score")))
    cut = lambda k, left, right: F.struct(_score(F.col("a"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"),
                                          F.col(left).alias("l"), F.col(right).alias("r"))
    three = (triples.select(lead.alias("w1"), second.alias("w2"), F.col("third").alias("w3"), F.col("pair").alias("front"),
                            rest.alias("back"), "a")
             .join(part("front"), "front").join(part("back"), "back")
             .join(word("w1"), "w1").join(word("w2"), "w2").join(word("w3"), "w3")
             .withColumn("cut", F.least(cut(1, "w1_f", "back_f"), cut(2, "front_f", "w3_f")))
             .select("w1", F.concat_ws(" ", "w1_word", "w2_word", "w3_word").alias("phrase"), "a", "cut.l", "cut.r", "cut.score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = two.unionByName(three).join(langs, "w1").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language in the ``documents`` table."""
    return mine(table(spark, root, "documents"))

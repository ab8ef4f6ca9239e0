"""Repeated phrases: words that an earlier document already has in the same 13-word sequence.

1. Every window of 13 words meets its equals by fingerprint.  That tells which
   documents hold a window first, and which groups of documents repeat it.
2. Each group of documents receives the texts of those first holders and cuts
   them into pieces of seven words.  Any 13 words of a holder contain one whole
   piece.  The pieces that recur in the group are compiled into an Aho-Corasick
   automaton.
3. The group's documents stream through the automaton.  Where a piece occurs,
   the words around it are compared with the holder's, and every common stretch
   of 13 words or more is removed.

So fingerprints only choose what to compare; what is removed is confirmed word
by word.  Each automaton covers one bounded group of documents, and the number
of groups follows ``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundhum.llm.exchange import PACKED, Sender, home, home_column, meet, pack_planes, parts_of, unpack_planes
from groundhum.llm.words import blocks, text_bytes, window_hashes, windows_in_rows, word_hashes, word_spans
from groundhum.sources.tables import table

RESULT = "doc_id long, n_words long, n_removed long, kept_text string"


def first_holders(docs: DataFrame, size: int, groups: int) -> DataFrame:
    """Packed ids of documents that hold a window first, by their own group and the group ``to`` that repeats it."""
    parts = parts_of(docs)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = Sender(parts, ["docs"])
        for batch in blocks(batches, "text"):
            data, offsets = text_bytes(batch["text"])
            starts, ends, firsts = word_spans(data, offsets)
            at = windows_in_rows(firsts, size)
            if len(at):
                ids = batch["doc_id"].to_numpy(zero_copy_only=False)
                prints = window_hashes(word_hashes(data, starts, ends), size)[at]
                yield from sender.add(prints, ids[np.searchsorted(firsts, at, side="right") - 1])
        yield from sender.flush()

    def together(parts_: Iterator[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        pairs = [np.zeros((0, 2), np.int64)]
        for keys, docs_ in parts_:
            first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            holder = np.repeat(np.minimum.reduceat(docs_, first), np.diff(np.append(first, len(keys))))
            late = holder < docs_
            pairs.append(np.unique(np.stack((holder[late], home(docs_[late], groups)), 1), axis=0))
        holder, to = np.unique(np.concatenate(pairs), axis=0).T
        own = home(holder, groups)
        order = np.argsort(own, kind="stable")
        borders = np.searchsorted(own[order], np.arange(groups + 1))
        full = np.flatnonzero(np.diff(borders)).tolist()
        packed = [pa.array([pack_planes(c[order][borders[i]: borders[i + 1]]) for i in full], pa.binary())
                  for c in (to, holder)]
        yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), *packed], ["part", "to", "holders"])

    sent = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(send, PACKED.format("docs binary"))
    return meet(sent, {"keys": np.uint64, "docs": np.int64}, together,
                "part int, to binary, holders binary", at_once=True)


class Text:
    """Words of one document: their fingerprints and their places in the UTF-8 text."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = text_bytes(column)
        self.starts, self.ends, self.firsts = word_spans(self.data, self.offsets)
        self.words = word_hashes(self.data, self.starts, self.ends)
        # all words with one space after each, so that pieces match whatever the white space was
        lengths = self.ends - self.starts + 1
        self.places = np.cumsum(lengths) - lengths
        within = np.arange(int(lengths.sum())) - np.repeat(self.places, lengths)
        source = np.repeat(self.starts, lengths) + within
        self.spaced = np.where(within < np.repeat(lengths - 1, lengths),
                               self.data[np.minimum(source, max(0, len(self.data) - 1))] if len(self.data) else 0,
                               np.uint8(32)).astype(np.uint8).tobytes()

    def between(self, first: int, last: int) -> str:
        """Words ``first`` to ``last - 1``, each followed by a space; bytes stand for themselves as characters."""
        end = self.places[last] if last < len(self.places) else len(self.spaced)
        return self.spaced[self.places[first]: end].decode("latin-1")


def covered_words(docs: Text, ids: np.ndarray, holders: Text, holder_ids: np.ndarray, size: int) -> np.ndarray:
    """Which words of ``docs`` lie in ``size`` words that a holder with a smaller id has too."""
    piece = (size + 1) // 2
    # of several holders with the same window, the first is enough
    at = windows_in_rows(holders.firsts, size)
    prints = window_hashes(holders.words, size)[at] if len(at) else np.zeros(0, np.uint64)
    shared = np.isin(prints, window_hashes(docs.words, size))
    at, prints = at[shared], prints[shared]
    order = np.lexsort((holder_ids[np.searchsorted(holders.firsts, at, side="right") - 1], prints))
    once = np.concatenate(([True], prints[order][1:] != prints[order][:-1]))[: len(order)]
    change = np.zeros(len(holders.words) + size + 1, np.int64)
    np.add.at(change, at[order][once], 1)
    np.add.at(change, at[order][once] + size - piece + 1, -1)
    recurs = np.cumsum(change) > 0
    places: dict[str, list[int]] = {}
    for row, (first, last) in enumerate(zip(holders.firsts[:-1].tolist(), holders.firsts[1:].tolist())):
        if last - first >= size:
            for at in range(first, last - piece + 1, piece):
                if recurs[at]:
                    places.setdefault(" " + holders.between(at, at + piece), []).append(at)
    change = np.zeros(len(docs.words) + 1, np.int64)
    if not places:
        return change[:-1] > 0
    automaton = ahocorasick.Automaton()
    for text, found in places.items():
        automaton.add_word(text, (len(text) - 1, found))
    automaton.make_automaton()
    row_of = np.searchsorted(holders.firsts, np.arange(len(holders.words)), side="right") - 1
    for row, (first, last) in enumerate(zip(docs.firsts[:-1].tolist(), docs.firsts[1:].tolist())):
        if last - first < size:
            continue
        own, base = int(ids[row]), int(docs.places[first])
        reached: dict[int, int] = {}  # shift between holder and document: end of the last stretch compared
        for end, (length, found) in automaton.iter(" " + docs.between(first, last)):
            here = None
            for there in found:
                source = int(row_of[there])
                if holder_ids[source] >= own:
                    continue
                if here is None:
                    here = int(np.searchsorted(docs.places, base + end - length))
                shift = there - here
                if reached.get(shift, -1) > here:
                    continue
                low = min(here - first, there - int(holders.firsts[source]))
                high = min(last - here, int(holders.firsts[source + 1]) - there)
                same = docs.words[here - low: here + high] == holders.words[there - low: there + high]
                before, after = np.flatnonzero(~same[:low]), np.flatnonzero(~same[low:])
                begin = here - low + (int(before[-1]) + 1 if len(before) else 0)
                stop = here + (int(after[0]) if len(after) else high)
                reached[shift] = stop
                if stop - begin >= size:
                    change[begin] += 1
                    change[stop] -= 1
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, size: int = 13) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, and the kept words joined by single spaces.

    Null and empty texts have no words.  Rows with the same id do not remove
    each other's words, and a row without an id neither gives nor loses any.
    """
    groups = parts_of(docs)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    grouped = docs.withColumn("part", home_column(groups))

    def lend(own: pa.Table, asked: pa.Table) -> pa.Table:
        none = np.zeros(0, np.int64)
        to, holder = (np.concatenate([none, *(unpack_planes(v, np.int64) for v in asked[c].to_pylist())])
                      for c in ("to", "holders"))
        pairs = pa.table({"to": to.astype(np.int32), "doc_id": holder}).group_by(["to", "doc_id"]).aggregate([])
        rows = pa.table({"doc_id": own["doc_id"], "row": np.arange(own.num_rows)})
        found = pairs.join(rows, "doc_id", join_type="inner")
        return own.select(["doc_id", "text"]).take(found["row"]).add_column(0, "to", found["to"])

    def strip(own: pa.Table, lent: pa.Table) -> pa.Table:
        texts, ids = Text(own["text"].combine_chunks()), own["doc_id"].fill_null(-2**63).to_numpy()
        holders = Text(lent["text"].combine_chunks() if lent.num_rows else pa.array([], pa.string()))
        gone = covered_words(texts, ids, holders, lent["doc_id"].to_numpy(), size)
        lengths = texts.ends - texts.starts + 1
        kept = np.frombuffer(texts.spaced, np.uint8)[np.repeat(~gone, lengths)]
        ends = np.concatenate(([0], np.cumsum(np.where(gone, 0, lengths))))[texts.firsts]
        removed = np.concatenate(([0], np.cumsum(gone)))[texts.firsts]
        rows = [kept[a: max(a, b - 1)].tobytes().decode() for a, b in zip(ends[:-1], ends[1:])]
        return pa.table({"doc_id": own["doc_id"], "n_words": np.diff(texts.firsts), "n_removed": np.diff(removed),
                         "kept_text": pa.array(rows, pa.string())})

    lent = (grouped.groupBy("part").cogroup(first_holders(docs, size, groups).groupBy("part"))
            .applyInArrow(lend, "to int, doc_id long, text string"))
    return grouped.groupBy("part").cogroup(lent.groupBy("to")).applyInArrow(strip, RESULT)


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Repeated 13-word sequences removed from the ``documents`` table, with a digest of what is kept."""
    return remove_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

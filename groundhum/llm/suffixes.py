"""Repeated byte strings: every byte that lies in 100 bytes which start earlier elsewhere.

Sorting all suffixes of a corpus would move many times its size.  It is enough
to sort the suffixes at *anchors*: the positions whose next 32 bytes have the
lowest fingerprint among neighbours.  Every string of 100 bytes holds an anchor,
at the same place wherever the string occurs.

1. Anchors meet by fingerprint, together with one of all bytes around them that
   a 100-byte string through the anchor can reach.  Where all of these have
   occurred earlier, every such string is a repeat, and that is settled.
2. For the rest, where an anchor has different surroundings, the suffixes are
   sorted.  Tasks send front-coded sorted runs: each suffix without the prefix
   it shares with the one before.  A loser tree merges the runs.  It knows how
   much each candidate shares with the last suffix it gave out and never
   compares those bytes again.
3. Equal strings of 100 bytes are neighbours in the merged order, as far as they
   lie to the right of the anchor; the bytes to its left are compared by
   fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundhum.llm.exchange import PACKED, Sender, home, home_column, meet, pack_planes, parts_of, unpack_planes
from groundhum.llm.words import BYTE_BASE, BYTE_VALUES, blocks, mix, powers, text_bytes
from groundhum.session import stored
from groundhum.sources.tables import table

ANCHOR = 32
SPANS = "part int, settled boolean, docs binary, copies binary, begins binary, ends binary"
RUNS = "part int, shared binary, tails binary, right binary, before binary, left binary, docs binary, copies binary, at binary"


def sliding(values: np.ndarray, size: int, lowest: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``size`` consecutive values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = lowest(values[:-step], values[step:])
        done += step
    return values


class Bytes:
    """Texts end to end, with fingerprints of any of their substrings."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = text_bytes(column)
        n = len(self.data)
        self.sums = np.concatenate((np.zeros(1, np.uint64),
                                    np.cumsum(BYTE_VALUES[self.data] * powers(BYTE_BASE, n), dtype=np.uint64)))
        self.back = powers(pow(BYTE_BASE, -1, 2**64), n + 1)
        whole = self.prints(self.offsets[:-1], self.offsets[1:])
        self.copies = (whole >> np.uint64(48)).astype(np.int16)  # tells rows with the same id apart

    def prints(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.back[begin] + (end - begin).astype(np.uint64))

    def anchors(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and fingerprints of the anchors of all strings of ``size`` bytes."""
        n = len(self.data)
        if n < size:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        every = np.arange(n - ANCHOR + 1)
        prints = self.prints(every, every + ANCHOR)
        reach = size - ANCHOR + 1
        least = sliding(prints, reach, np.minimum)
        row_end = np.repeat(self.offsets[1:], np.diff(self.offsets))[: len(least)]
        least[np.arange(len(least)) + size > row_end] = 0
        edge = np.zeros(reach - 1, np.uint64)
        chosen = np.flatnonzero(sliding(np.concatenate((edge, least, edge)), reach, np.maximum) == prints)
        return chosen, prints[chosen]


def starts_earlier(group: np.ndarray, docs: np.ndarray, copies: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which members have another of their group in a document with a smaller id, or earlier in their own."""
    order = np.lexsort((at, copies, docs, group))
    g, d, c = group[order], docs[order], copies[order]
    new = np.concatenate(([True], g[1:] != g[:-1]))[: len(g)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(g)), 0))
    own = new | np.concatenate(([True], (d[1:] != d[:-1]) | (c[1:] != c[:-1])))[: len(g)]
    out = np.zeros(len(g), bool)
    out[order] = (d != d[first]) | ~own
    return out


def _spans(parts: int, settled: bool, docs: np.ndarray, copies: np.ndarray, begins: np.ndarray, ends: np.ndarray
           ) -> pa.RecordBatch:
    """Byte spans of documents, packed for the groups that hold these documents."""
    part = home(docs, parts)
    order = np.lexsort((begins, docs, part))
    columns = [c[order] for c in (docs, copies, begins, ends)]
    borders = np.searchsorted(part[order], np.arange(parts + 1))
    full = np.flatnonzero(np.diff(borders)).tolist()
    packed = [pa.array([pack_planes(c[borders[i]: borders[i + 1]]) for i in full], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array([settled] * len(full), pa.bool_()), *packed],
                                      ["part", "settled", "docs", "copies", "begins", "ends"])


def _unpacked(spans: pa.Table) -> list[np.ndarray]:
    kinds = {"docs": np.int64, "copies": np.int16, "begins": np.int32, "ends": np.int32}
    return [np.concatenate([np.zeros(0, t), *(unpack_planes(v, t) for v in spans[c].to_pylist())]) for c, t in kinds.items()]


def _places(texts: Bytes, ids: np.ndarray, docs: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row that has spans: pairs of span and row (identical rows share their spans)."""
    key = lambda d, c: mix(d.view(np.uint64)) + c.view(np.uint16).astype(np.uint64)
    rows, spans = key(ids, texts.copies), key(docs, copies)
    order = np.argsort(rows, kind="stable")
    low, high = (np.searchsorted(rows[order], spans, side) for side in ("left", "right"))
    span = np.repeat(np.arange(len(spans)), high - low)
    nth = np.arange(len(span)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    return span, order[low[span] + nth]


def settle_anchors(docs: DataFrame, size: int, parts: int) -> DataFrame:
    """Spans that certainly repeat, and anchors (as empty spans) whose suffixes must be sorted."""
    left = size - ANCHOR

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = Sender(parts, ["around", "docs", "copies", "at"], 750_000)
        for batch in blocks(batches, "text", 1_000_000):
            texts = Bytes(batch["text"])
            at, prints = texts.anchors(size)
            row = np.searchsorted(texts.offsets, at, side="right") - 1
            begin, end = texts.offsets[row], texts.offsets[row + 1]
            low, high = np.maximum(begin, at - left), np.minimum(end, at + size)
            around = mix(texts.prints(low, high) + (at - low).astype(np.uint64))
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            yield from sender.add(prints, around, ids[row], texts.copies[row], (at - begin).astype(np.int32))
        yield from sender.flush()

    def together(keys, around, docs_, copies, at) -> Iterator[pa.RecordBatch]:
        late = starts_earlier(mix(keys) + around, docs_, copies, at)
        yield _spans(parts, True, docs_[late], copies[late], np.maximum(0, at[late] - left), at[late] + np.int32(size))
        keys, around, docs_, copies, at = (c[~late] for c in (keys, around, docs_, copies, at))
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))[: len(keys)]
        count = np.diff(np.append(first, len(keys)))
        open_ = np.repeat(count > 1, count)
        yield _spans(parts, False, docs_[open_], copies[open_], at[open_], at[open_])

    sent = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        send, PACKED.format("around binary, docs binary, copies binary, at binary"))
    return meet(sent, {"keys": np.uint64, "around": np.uint64, "docs": np.int64, "copies": np.int16, "at": np.int32},
                together, SPANS)


def sorted_runs(own: pa.Table, anchors: pa.Table, size: int, parts: int) -> pa.Table:
    """The suffixes at a group's open anchors, sorted and front-coded, one run for each part."""
    texts, ids = Bytes(own["text"].combine_chunks()), own["doc_id"].fill_null(-2**63).to_numpy()
    docs, copies, at, _ = _unpacked(anchors)
    span, row = _places(texts, ids, docs, copies)
    _, once = np.unique(span, return_index=True)  # identical rows say the same
    span, row = span[once], row[once]
    docs, copies, at = docs[span], copies[span], at[span]
    here, left = texts.offsets[row] + at, size - ANCHOR
    before = np.minimum(at, left).astype(np.uint8)
    right = np.minimum(texts.offsets[row + 1] - here, size).astype(np.uint8)
    padded = np.concatenate((np.zeros(left, np.uint8), texts.data, np.zeros(size, np.uint8)))
    suffix = padded[(here + left)[:, None] + np.arange(size)] * (np.arange(size) < right[:, None])
    prefix = padded[(here + left - 1)[:, None] - np.arange(left)] * (np.arange(left) < before[:, None])
    prints = texts.prints(here, here + ANCHOR)
    part = ((prints >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int64)
    words = np.concatenate((suffix, np.zeros((len(suffix), -size % 8), np.uint8)), 1).view(">u8")
    order = np.lexsort((right, *words.T[::-1], part))
    suffix, part = suffix[order], part[order]
    same = np.zeros(len(order), np.uint8)
    if len(order) > 1:
        differs = suffix[1:] != suffix[:-1]
        same[1:] = np.where(differs.any(1), differs.argmax(1), size)
        same[1:][part[1:] != part[:-1]] = 0
    same = np.minimum(same, right[order])
    rows = []
    for p in np.unique(part).tolist():
        a, b = np.searchsorted(part, [p, p + 1])
        o = order[a:b]
        place = np.arange(size)
        tail = suffix[a:b][(place >= same[a:b, None]) & (place < right[o][:, None])]
        rows.append([p, same[a:b].tobytes(), tail.tobytes(), right[o].tobytes(), before[o].tobytes(),
                     prefix[o].tobytes(), pack_planes(docs[o]), pack_planes(copies[o]), pack_planes(at[o].astype(np.int32))])
    names = [c.split()[0] for c in RUNS.split(", ")]
    return pa.table({n: pa.array([r[i] for r in rows], pa.binary() if i else pa.int32()) for i, n in enumerate(names)})


def decoded(shared: bytes, tails: bytes, right: bytes) -> Iterator[tuple[bytes, int]]:
    """The suffixes of a front-coded run and how much each shares with the one before."""
    last, at = b"", 0
    for same, length in zip(shared, right):
        last = last[:same] + tails[at: at + length - same]
        at += length - same
        yield last, same


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes are known already."""
    low, high = known, min(len(a), len(b))
    if a[low: high] == b[low: high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low: middle] == b[low: middle]:
            low = middle
        else:
            high = middle
    return low


def merge_runs(runs: list[Iterator[tuple[bytes, int]]]) -> tuple[list[int], list[int]]:
    """The run that each suffix of the merged order comes from, and what it shares with the suffix before it.

    Inner nodes of the tree keep the loser of their last match together with
    the length it shares with the winner.  A candidate that shares more with
    the last suffix given out is smaller; only equal lengths need a look at the
    bytes, and only at those after the shared ones.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    end = (None, -1, -1)

    def head(run: int) -> tuple[bytes | None, int, int]:
        text, same = next(runs[run], (None, -1))
        return (text, same, run) if text is not None else end

    def play(a, b):
        """Winner and loser of two candidates that were compared with the same suffix."""
        if a[1] != b[1]:
            return (a, b) if a[1] > b[1] else (b, a)
        if a[0] is None:
            return a, b
        same = common_prefix(a[0], b[0], a[1])
        if a[0][same:] <= b[0][same:]:
            return a, (b[0], same, b[2])
        return b, (a[0], same, a[2])

    losers = [end] * leaves
    level = [head(r) if r < len(runs) else end for r in range(leaves)]
    level = [(t, 0 if t is not None else -1, r) for t, _, r in level]
    first = leaves // 2
    while len(level) > 1:
        matches = [play(a, b) for a, b in zip(level[::2], level[1::2])]
        losers[first: first + len(matches)] = [m[1] for m in matches]
        level = [m[0] for m in matches]
        first //= 2
    winner, origin, shared = level[0], [], []
    while winner[0] is not None:
        origin.append(winner[2])
        shared.append(winner[1])
        node = (leaves + winner[2]) // 2
        winner = head(winner[2])
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
    return origin, shared


def repeated_spans(shared, right, before, left, docs, copies, at, size: int) -> tuple[np.ndarray, ...]:
    """Index, begin and end of the spans that repeat around sorted suffixes."""
    reach = size - ANCHOR
    late = np.zeros((len(docs), reach + 2), bool)
    prefix = np.zeros(len(docs), np.uint64)
    for back in range(reach + 1):  # strings that begin so many bytes before the anchor
        if back:
            prefix = prefix * np.uint64(BYTE_BASE) + BYTE_VALUES[left[:, back - 1]]
        run = np.cumsum(shared < size - back)
        valid = np.flatnonzero((before >= back) & (right >= size - back))
        counts = np.bincount(run[valid], minlength=run[-1] + 1 if len(run) else 0)
        valid = valid[counts[run[valid]] > 1]
        if len(valid):
            group = mix(run[valid].astype(np.uint64)) + mix(prefix[valid])
            late[valid, back + 1] = starts_earlier(group, docs[valid], copies[valid], at[valid])
    edges = np.diff(np.concatenate((late, np.zeros((len(docs), 1), bool)), 1).astype(np.int8), axis=1)
    index, low = np.nonzero(edges == 1)
    high = np.nonzero(edges == -1)[1] - 1
    return index, at[index] - high, at[index] - low + size


def _merge_parts(size: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[dict]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                held.setdefault(row["part"], []).append(row)
        for part in list(held):
            runs = held.pop(part)
            origin, shared = merge_runs([decoded(r["shared"], r["tails"], r["right"]) for r in runs])
            # the n-th suffix of a run stays its n-th in the merged order
            order = np.empty(len(origin), np.int64)
            order[np.argsort(origin, kind="stable")] = np.arange(len(origin))
            gather = lambda values: np.concatenate(values)[order]
            right, before = (gather([np.frombuffer(r[c], np.uint8) for r in runs]) for c in ("right", "before"))
            left = gather([np.frombuffer(r["left"], np.uint8).reshape(-1, size - ANCHOR) for r in runs])
            docs, copies, at = (gather([unpack_planes(r[c], t) for r in runs])
                                for c, t in (("docs", np.int64), ("copies", np.int16), ("at", np.int32)))
            index, begins, ends = repeated_spans(np.array(shared), right, before, left, docs, copies, at, size)
            yield _spans(parts, True, docs[index], copies[index], begins.astype(np.int32), ends.astype(np.int32))
    return run


def remove_repeats(docs: DataFrame, size: int = 100) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (removed runs) and the bytes that are kept.

    Null and empty texts have no bytes.  Rows with the same id do not remove
    each other's bytes, and a row without an id neither gives nor loses any.
    """
    parts = parts_of(docs)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    grouped = docs.withColumn("part", home_column(parts))

    def runs(own: pa.Table, anchors: pa.Table) -> pa.Table:
        return sorted_runs(own, anchors, size, parts)

    def strip(own: pa.Table, spans: pa.Table) -> pa.Table:
        texts, ids = Bytes(own["text"].combine_chunks()), own["doc_id"].fill_null(-2**63).to_numpy()
        docs_, copies, begins, ends = _unpacked(spans)
        span, row = _places(texts, ids, docs_, copies)
        change = np.zeros(len(texts.data) + 1, np.int64)
        np.add.at(change, texts.offsets[row] + begins[span], 1)
        np.add.at(change, np.minimum(texts.offsets[row] + ends[span], texts.offsets[row + 1]), -1)
        gone = np.cumsum(change[:-1]) > 0
        opens = gone & ~np.concatenate(([False], gone[:-1]))[: len(gone)]
        filled = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        opens[filled] = gone[filled]
        total = lambda x: np.concatenate(([0], np.cumsum(x)))[texts.offsets]
        borders, data = total(~gone), texts.data[~gone]
        kept = [data[a:b].tobytes() for a, b in zip(borders[:-1], borders[1:])]
        return pa.table({"doc_id": own["doc_id"], "n_bytes": np.diff(texts.offsets), "n_removed": np.diff(total(gone)),
                         "n_spans": np.diff(total(opens)), "kept": pa.array(kept, pa.binary())})

    settled = stored(settle_anchors(docs, size, parts), "anchors")
    sent = (grouped.groupBy("part").cogroup(settled.where("not settled").groupBy("part")).applyInArrow(runs, RUNS))
    merged = sent.repartition("part").mapInArrow(_merge_parts(size, parts), SPANS)
    spans = settled.where("settled").unionByName(merged)
    return (grouped.groupBy("part").cogroup(spans.groupBy("part"))
            .applyInArrow(strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def document_suffixes(spark: SparkSession, root: str) -> DataFrame:
    """Repeated 100-byte strings removed from the ``documents`` table, with a digest of what is kept."""
    return remove_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Hard negatives: for an anchor and each of its nearest vectors of the same label, close vectors of other labels.

Vectors become integers, so scores are exact and ties are real.  They are kept in
blocks, sorted so that neighbours lie together in short windows.  Each window
stores its range of lengths and of angles to a few reference directions of the
block.  By the triangle inequality for angles these give bounds on the scores
of an anchor with the window, and only windows whose bounds meet the wanted range
are scored.  How many can be left out depends on the data: many where vectors form
clusters, few where they point everywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundhum.llm.memory import give_back
from groundhum.session import stored

SCALE, LARGEST = 256, 2.0**24
REFERENCES, WINDOW, AT_ONCE = 8, 256, 16
CHUNK, LANE = 256, 64  # anchors handled together, and chunks sent to a block together
INDEX = ("size int, block int, ids binary, labels binary, vectors binary, firsts binary, references binary, low_angles binary, "
         "high_angles binary, low_lengths binary, high_lengths binary")
ANCHORS = "size int, chunk int, ids binary, labels binary, vectors binary"
FOUND = "size int, chunk int, slots binary, scores binary, partners binary"
POSITIVES = "size int, chunk int, positives binary, positive_scores binary"
NEGATIVES = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def _table(schema: str, *rows: tuple) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.table([pa.array([r[i] for r in rows], kinds[kind]) for i, (_, kind) in enumerate(fields)], [name for name, _ in fields])


def _rows(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and integer vectors in order of id.  Of rows with one id, the least label, then vector counts."""
    ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
    flat = pa.concat_arrays([c.flatten() for c in table["embedding"].chunks]).to_numpy(zero_copy_only=False)
    vectors = np.clip(np.floor(flat.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int32).reshape(len(ids), size)
    order = np.argsort(ids, kind="stable")
    if np.any(ids[order][1:] == ids[order][:-1]):
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        order = order[np.concatenate(([True], ids[order][1:] != ids[order][:-1]))]
    return ids[order], labels[order], vectors[order]


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.linalg.norm(vectors.astype(np.float64), axis=1)
    return vectors / np.maximum(lengths, 1)[:, None], lengths


def _angles(directions: np.ndarray, references: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ references.T, -1, 1))


def build_index(key: tuple, table: pa.Table) -> pa.Table:
    """One block of vectors, sorted by label, nearest reference and angle to it, with the ranges of its windows."""
    size, block = (int(k.as_py()) for k in key)
    ids, labels, vectors = _rows(table, size)
    directions, lengths = _directions(vectors)
    references = directions[:1]
    while len(references) < min(REFERENCES, len(ids)):  # the next one is farthest from those so far
        nearest = _angles(directions, references).min(1)
        references = np.vstack((references, directions[[int(np.argmax(nearest))]]))
    angles = _angles(directions, references)
    near = angles.argmin(1)
    order = np.lexsort((angles.min(1), near, labels))
    ids, labels, vectors, angles, lengths = (x[order] for x in (ids, labels, vectors, angles, lengths))
    sections = np.append(np.flatnonzero(np.concatenate(([True], labels[1:] != labels[:-1]))), len(ids))
    firsts = np.concatenate([np.arange(a, b, WINDOW) for a, b in zip(sections[:-1], sections[1:])])
    ranges = [f.reduceat(x, firsts) for x in (angles, lengths) for f in (np.minimum, np.maximum)]
    return _table(INDEX, (size, block, *(x.tobytes() for x in (ids, labels.astype(np.int64), vectors, np.append(firsts, len(ids)),
                                                               references, *ranges))))


def pack_anchors(key: tuple, table: pa.Table) -> pa.Table:
    size, chunk = (int(k.as_py()) for k in key)
    ids, labels, vectors = _rows(table, size)
    return _table(ANCHORS, (size, chunk, ids.tobytes(), labels.astype(np.int64).tobytes(), vectors.tobytes()))


class Best:
    """The highest scores of each slot, ties by smaller id; ``least`` is what a new one must reach."""

    def __init__(self, keep: int, least: np.ndarray):
        self.keep, self.least = keep, least.copy()
        self.slots, self.scores, self.ids = (np.zeros(0, np.int64) for _ in range(3))

    def offer(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        slots, scores, ids = (np.concatenate(x) for x in ((self.slots, slots), (self.scores, scores), (self.ids, ids)))
        order = np.lexsort((ids, -scores, slots))
        slots = slots[order]
        first = np.flatnonzero(np.concatenate(([True], slots[1:] != slots[:-1]))[: len(slots)])
        rank = np.arange(len(slots)) - np.repeat(first, np.diff(np.append(first, len(slots))))
        kept = rank < self.keep
        self.slots, self.scores, self.ids = slots[kept], scores[order][kept], ids[order][kept]
        full = rank[kept] == self.keep - 1
        self.least.reshape(-1)[self.slots[full]] = self.scores[full]


class Block:
    """One block of the index, ready to be searched."""

    def __init__(self, row: dict):
        size, read = row["size"], lambda name, kind: np.frombuffer(row[name], kind)
        self.ids, self.labels, self.firsts = read("ids", np.int64), read("labels", np.int64), read("firsts", np.int64)
        self.vectors = read("vectors", np.int32).reshape(len(self.ids), size)
        self.references = read("references", np.float64).reshape(-1, size)
        self.low_angles, self.high_angles = (read(f"{x}_angles", np.float64).reshape(len(self.firsts) - 1, -1) for x in ("low", "high"))
        self.low_lengths, self.high_lengths = read("low_lengths", np.float64), read("high_lengths", np.float64)
        self.scored = 0

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible score of each anchor with each window, with room for rounding."""
        directions, lengths = _directions(anchors)
        angle = _angles(directions, self.references)[:, None, :]
        nearest = np.maximum(0, np.maximum(self.low_angles - angle, angle - self.high_angles)).max(2)
        low, high = angle + self.low_angles, angle + self.high_angles
        farthest = np.where(high <= np.pi, high, np.where(low >= np.pi, 2 * np.pi - low, np.pi)).min(2)
        short, long = lengths[:, None] * self.low_lengths, lengths[:, None] * self.high_lengths
        most, least = np.cos(nearest), np.cos(farthest)
        room = 1 + 1e-7 * long
        return np.where(least < 0, long, short) * least - room, np.where(most > 0, long, short) * most + room

    def search(self, anchors: np.ndarray, windows: np.ndarray, best: Best, most: np.ndarray, allowed) -> None:
        """Offers ``best`` all scores up to ``most`` (anchors, ranges) in ``windows`` that can still count.

        ``allowed(anchor, row)`` says which pairs take part.
        """
        lowest, highest = (x[:, windows] for x in self.bounds(anchors))
        ranges = most.shape[1]
        limit = np.linalg.norm(anchors.astype(np.float64), axis=1).max() * self.high_lengths.max()
        kind = np.float32 if limit < 2**24 else np.float64 if limit < 2**53 else np.int64  # sums stay exact
        left = anchors.astype(kind)
        order = np.argsort(-highest.max(0), kind="stable")
        for i in range(0, len(order), AT_ONCE):
            some = order[i: i + AT_ONCE]
            meets = (highest[:, None, some] >= best.least[:, :, None]) & (lowest[:, None, some] <= most[:, :, None])
            some = np.sort(windows[some[meets.any((0, 1))]])
            if not len(some):
                continue
            rows = np.concatenate([np.arange(self.firsts[w], self.firsts[w + 1]) for w in some])
            scores = left @ self.vectors[rows].astype(kind).T
            self.scored += scores.size
            found = []
            for p in range(ranges):
                anchor, at = np.nonzero((scores >= best.least[:, p, None]) & (scores <= most[:, p, None]))
                right = allowed(anchor, rows[at])
                anchor, at = anchor[right], at[right]
                found.append((anchor * ranges + p, scores[anchor, at].astype(np.int64), self.ids[rows[at]]))
            best.offer(*(np.concatenate(x) for x in zip(*found)))


def _anchor_rows(table: pa.Table):
    for row in table.to_pylist():
        ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
        yield row, ids, labels, np.frombuffer(row["vectors"], np.int32).reshape(len(ids), row["size"])


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (vec_id, embedding, label) for which ``anchors`` holds.

    An anchor's positives are its ``positives`` best rows of the same label.  For
    each, the ``negatives`` best rows of other labels are returned whose score
    lies between ``low`` and ``high`` per cent of the positive's.  A component x
    counts as floor(256 x), held within 2^24; ties go to the smaller id.  Rows
    without an id, a label or a vector of finite components take no part, and of
    rows with one id only one does.  Vectors are compared with those of equal
    size.  An empty table gives no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where("vec_id is not null and label is not null and size(embedding) > 0").where(finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", F.size("embedding").alias("size"),
        F.coalesce(anchors, F.lit(False)).alias("asks"))
    n, asking = (int(x or 0) for x in rows.agg(F.count("*"), F.count_if("asks")).first())
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    blocks = max(1, -(-n // 100_000), min(parts, -(-n // 2_000)))
    chunks = max(1, -(-asking // CHUNK))
    deal = lambda parts_: F.pmod(F.xxhash64("vec_id"), F.lit(parts_)).cast("int")
    index = stored(rows.drop("asks").groupBy("size", deal(blocks).alias("block")).applyInArrow(build_index, INDEX), "vector-blocks")
    packed = stored(rows.where("asks").drop("asks").groupBy("size", deal(chunks).alias("chunk")).applyInArrow(pack_anchors, ANCHORS),
                    "anchors")

    def everywhere(asked: DataFrame, search) -> DataFrame:
        """Every chunk of anchors meets every block; a group is one block and a bounded number of chunks."""
        up_to = lambda last: F.explode(F.sequence(F.lit(0), F.lit(last)))
        sent = asked.withColumn("lane", F.floor(F.col("chunk") / LANE).cast("int")).withColumn("block", up_to(blocks - 1))
        met = index.withColumn("lane", up_to((chunks - 1) // LANE))
        key = ["size", "block", "lane"]
        # a stated number: the groups are small in bytes but not in work, so they should not be joined into few tasks
        return met.repartition(parts, *key).groupBy(*key).cogroup(sent.repartition(parts, *key).groupBy(*key)).applyInArrow(
            search, FOUND)

    def search_positives(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        for block in map(Block, left.to_pylist()):
            of_window = block.labels[block.firsts[:-1]]
            for row, ids, labels, asked in _anchor_rows(right):
                for label in np.unique(labels):
                    mine_, windows = np.flatnonzero(labels == label), np.flatnonzero(of_window == label)
                    if len(windows):
                        best = Best(positives, np.full((len(mine_), 1), -np.inf))
                        block.search(asked[mine_], windows, best, np.full((len(mine_), 1), np.inf),
                                     lambda anchor, at, own=ids[mine_]: own[anchor] != block.ids[at])
                        out.append((row["size"], row["chunk"], mine_[best.slots].tobytes(), best.scores.tobytes(), best.ids.tobytes()))
        give_back()
        return _table(FOUND, *out)

    def merged(found: pa.Table, keep: int, slots: int) -> Best:
        best = Best(keep, np.full((slots, 1), -np.inf))
        read = lambda name: np.frombuffer(b"".join(found[name].to_pylist()), np.int64)
        best.offer(read("slots"), read("scores"), read("partners"))
        return best

    def merge_positives(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        for row, ids, *_ in _anchor_rows(right):
            best = merged(left, positives, len(ids))
            first = np.searchsorted(best.slots, np.arange(len(ids)))
            place = best.slots * positives + np.arange(len(best.slots)) - first[best.slots]
            who, score = np.full(len(ids) * positives, -1, np.int64), np.full(len(ids) * positives, np.iinfo(np.int64).min)
            who[place], score[place] = best.ids, best.scores
            out.append((row["size"], row["chunk"], who.tobytes(), score.tobytes()))
        return _table(POSITIVES, *out)

    def search_negatives(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        for block in map(Block, left.to_pylist()):
            for row, ids, labels, asked in _anchor_rows(right):
                score = np.frombuffer(row["positive_scores"], np.int64).reshape(-1, positives)
                there = score > np.iinfo(np.int64).min
                score = np.where(there, score, 0)
                best = Best(negatives, np.where(there, -(-low * score // 100), np.inf))
                block.search(asked, np.arange(len(block.firsts) - 1), best, np.where(there, high * score // 100, -np.inf),
                             lambda anchor, at: labels[anchor] != block.labels[at])
                out.append((row["size"], row["chunk"], best.slots.tobytes(), best.scores.tobytes(), best.ids.tobytes()))
        give_back()
        return _table(FOUND, *out)

    def merge_negatives(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        parts_ = []
        for row, ids, *_ in _anchor_rows(right):
            best = merged(left, negatives, len(ids) * positives)
            rank = np.arange(len(best.slots)) - np.searchsorted(best.slots, best.slots) + 1
            who, score = (np.frombuffer(row[c], np.int64)[best.slots] for c in ("positives", "positive_scores"))
            parts_.append(pa.table([pa.array(x) for x in (ids[best.slots // positives], who, rank.astype(np.int32), best.ids, score,
                                                          best.scores)], [f.split()[0] for f in NEGATIVES.split(", ")]))
        return pa.concat_tables(parts_) if parts_ else _table(NEGATIVES)

    chunk = ["size", "chunk"]
    near = stored(everywhere(packed, search_positives).groupBy(*chunk).cogroup(packed.groupBy(*chunk)).applyInArrow(
        merge_positives, POSITIVES), "positives")
    asked = packed.join(near, chunk)
    return everywhere(asked, search_negatives).groupBy(*chunk).cogroup(asked.groupBy(*chunk)).applyInArrow(merge_negatives, NEGATIVES)

"""Near-duplicate documents: components of texts whose five-word shingles overlap by 80 per cent.

The global order of shingles is the order of their fingerprints, and it is cut
into fragments.  Two sets that differ in d shingles disagree in at most d
fragments, so among the first d + 1 filled ones they share one whole; documents
meet on these fragments.  Large sets use some more than d + 1 and in return skip
their most crowded meetings, so a passage that many documents quote does not
bring all of them together.  Larger sets have more fragments, at a number that
leaves enough of them filled (the chance of too few is below one in 10^9 for a
document, and nil below 32 shingles, where each shingle is its own fragment).

A parity bitmap of each set gives a lower bound for how much two sets differ and
rules out most pairs that met.  For the others, the partial overlaps of the
fragments are counted separately and summed.  Equal sets are one class and never paired.  In a group
that met, every class is first compared with one centre.  Where members still
lie in different components, the bitmaps of the others are compared block by
block: first each class is tried with the closest one only, which joins most of a
large group, then every pair that may still link two components is counted, so no
link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundhum.llm.components import connected_components
from groundhum.llm.exchange import PACKED, Sender, meet, parts_of
from groundhum.llm.words import blocks, lower_ascii, mix, text_bytes, window_hashes, windows_in_rows, word_hashes, word_spans
from groundhum.session import stored
from groundhum.sources.tables import table

SHINGLE = 5
FRAGMENTS = 8  # of the order, for counting overlaps
SPARING = 128  # sets from this size on can skip a 24th of their size in meetings; their partners need spare ones
BITMAP = 1024
EARLIEST = 16  # meetings of a class that tell whether a pair has met before
LAST = 2**63 - 1


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row in ascending order, end to end, and where each row starts.

    A text of fewer than five words is one shingle; one without words has none.
    """
    data, offsets = text_bytes(column)
    data = lower_ascii(data)
    starts, ends, firsts = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    at = windows_in_rows(firsts, SHINGLE)
    row = np.searchsorted(firsts, at, side="right") - 1
    prints = window_hashes(words, SHINGLE)[at] if len(at) else np.zeros(0, np.uint64)
    counts = np.diff(firsts)
    for n in range(1, SHINGLE):
        short = np.flatnonzero(counts == n)
        if len(short):
            first = firsts[:-1][short]
            whole = np.array([window_hashes(words[f: f + n], n)[0] for f in first], np.uint64)
            row, prints = np.concatenate((row, short)), np.concatenate((prints, mix(whole + np.uint64(n))))
    order = np.lexsort((prints, row))
    row, prints = row[order], prints[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (prints[1:] != prints[:-1])
    row, prints = row[new], prints[new]
    return prints, np.searchsorted(row, np.arange(len(column) + 1))


def class_ids(prints: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """A fingerprint of each row's whole set; zero if empty."""
    out, sizes = np.zeros(len(firsts) - 1, np.uint64), np.diff(firsts)
    full = sizes > 0
    if full.any():
        out[full] = mix(np.add.reduceat(mix(prints ^ np.uint64(0x5851F42D4C957F2D)), firsts[:-1][full])
                        + sizes[full].astype(np.uint64)) | np.uint64(1)
    return out


def meeting_keys(prints: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys on which similar sets meet, and the row of each.

    A pair meets at the level of its larger set: sizes up to 32, 64, 128 and so
    on.  A set that may have a partner on the next level has keys on both.
    """
    sizes = np.diff(firsts)
    keys, rows = [], []
    level_of = lambda size: np.where(size < 32, 0, np.floor(np.log2(np.maximum(size, 1))).astype(np.int64))
    own, next_ = level_of(sizes), level_of(sizes * 5 // 4)
    for level in np.unique(np.concatenate((own, next_))).tolist():
        member = np.flatnonzero((sizes > 0) & ((own == level) | (next_ == level)))
        if not len(member):
            continue
        counts = sizes[member]
        doc = np.repeat(np.arange(len(member)), counts)
        place = np.repeat(firsts[:-1][member] - np.cumsum(counts) + counts, counts) + np.arange(len(doc))
        values = prints[place]
        top = 2 << level
        count = top // 2 if level < 7 else top * 9 // 20
        cut = values if not level else (values >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (cut[1:] != cut[:-1])
        begin = np.flatnonzero(new)
        content = np.add.reduceat(mix(values + np.uint64(level)), begin)
        doc = doc[begin]
        rank = np.arange(len(doc)) - np.searchsorted(doc, doc)
        largest = counts * 5 // 4 if not level else np.minimum(counts * 5 // 4, top - 1)
        used = rank <= ((counts + largest) // 9 + np.where(largest < SPARING, 0, counts // 6))[doc]
        keys.append(mix(content[used] * np.uint64(0x9E3779B97F4A7C15) + cut[begin][used]))
        rows.append(member[doc[used]])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(rows)


def parity_bitmaps(prints: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """For each row, which of 1024 cells an odd number of its shingles falls into, as 16 numbers."""
    rows = len(firsts) - 1
    cell = np.repeat(np.arange(rows), np.diff(firsts)) * BITMAP + (prints >> np.uint64(54)).astype(np.int64)
    odd = (np.bincount(cell, minlength=rows * BITMAP) & 1).astype(np.uint8)
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * (BITMAP // 64)),
                                    pa.array(np.packbits(odd).view(np.int64)))


def _classes(docs: DataFrame) -> DataFrame:
    """doc_id, copy (a hash of the text), n_shingles, class (null if empty) and bitmap of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            prints, firsts = shingle_sets(batch["text"])
            ids = class_ids(prints, firsts)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["copy"], pa.array(np.diff(firsts)), pa.array(ids.view(np.int64), mask=ids == 0),
                 parity_bitmaps(prints, firsts)],
                ["doc_id", "copy", "n_shingles", "class", "bitmap"])
    return (docs.withColumn("copy", F.xxhash64("text"))
            .mapInArrow(run, "doc_id long, copy long, n_shingles long, class long, bitmap array<long>"))


def _meetings(docs: DataFrame) -> DataFrame:
    """Keys that several classes share: key, class, and how many classes meet there."""
    parts = parts_of(docs)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = Sender(parts, ["classes"])
        for batch in blocks(batches, "text"):
            prints, firsts = shingle_sets(batch["text"])
            keys, row = meeting_keys(prints, firsts)
            yield from sender.add(keys, class_ids(prints, firsts)[row])
        yield from sender.flush()

    def together(keys: np.ndarray, classes: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((classes, keys))
        keys, classes = keys[order], classes[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (classes[1:] != classes[:-1])
        keys, classes = keys[new], classes[new]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        size = np.diff(np.append(first, len(keys)))
        size = np.repeat(size, size)
        yield pa.RecordBatch.from_arrays([pa.array(c[size > 1].view(np.int64)) for c in (keys, classes, size)],
                                         ["key", "class", "members"])

    sent = docs.select("text").mapInArrow(send, PACKED.format("classes binary"))
    return meet(sent, {"keys": np.uint64, "classes": np.uint64}, together, "key long, class long, members long")


def _fragments(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles of each class of ``wanted``, cut into fragments of the global order: one row per class and fragment.

    ``wanted`` names a document of each class by doc_id and copy.  Repeated rows
    bring the same document several times, so classes of several rows are reduced to one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            prints, firsts = shingle_sets(batch["text"])
            ids = class_ids(prints, firsts)
            row = np.repeat(np.arange(len(ids)), np.diff(firsts))
            cell = row * FRAGMENTS + (prints >> np.uint64(61)).astype(np.int64)
            borders = np.searchsorted(cell, np.arange(len(ids) * FRAGMENTS + 1))
            yield pa.RecordBatch.from_arrays(
                [batch["several"].take(pa.array(np.repeat(np.arange(len(ids)), FRAGMENTS))),
                 pa.array(np.repeat(ids, FRAGMENTS).view(np.int64)),
                 pa.array(np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(ids))),
                 pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(prints.view(np.int64)))],
                ["several", "class", "fragment", "shingles"])

    same = (F.xxhash64("text") == F.col("copy")) & docs["doc_id"].eqNullSafe(wanted["doc_id"])
    made = stored(docs.join(wanted, same).select("text", "several")
                  .mapInArrow(run, "several boolean, class long, fragment int, shingles array<long>"), "fragments")
    single = made.where("several").groupBy("class", "fragment").agg(F.first("shingles").alias("shingles"))
    return made.where("not several").drop("several").unionByName(stored(single, "single-fragments"))


def _possible(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """The pairs (a, b) that sizes and bitmaps allow to overlap by 80 per cent, with both sizes."""
    size = lambda side: sizes.select(F.col("class").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                     F.col("bitmap").alias(f"bitmap_{side}"))
    differ = F.aggregate(F.zip_with("bitmap_a", "bitmap_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0),
                         lambda total, bits: total + bits)
    return (pairs.join(size("a"), "a").join(size("b"), "b")
            .where("100 * least(n_a, n_b) >= 80 * greatest(n_a, n_b)").where(9 * differ <= F.col("n_a") + F.col("n_b"))
            .select("a", "b", "n_a", "n_b"))


def _alike_but_apart(members: DataFrame, block: int = 1_000, closest: bool = False) -> DataFrame:
    """Pairs (a, b) that met, lie in different components and may overlap by 80 per cent, with both sizes.

    The classes of a meeting are dealt into blocks of about ``block``, and any two
    blocks are compared in one place, so no task holds a whole large meeting.
    Only the pairs that sizes and bitmaps allow leave the comparison, and not from
    a meeting after one that both classes have among their earliest.  With
    ``closest``, each class gives one pair in a place at most.
    """
    earliest = F.slice(F.array_sort(F.concat(F.collect_list("key"), F.array_repeat(F.lit(LAST), EARLIEST))), 1, EARLIEST)
    members = members.join(members.groupBy("class").agg(earliest.alias("earliest")), "class")
    blocks_ = F.ceil(F.col("members") / block)
    ours = F.pmod(F.xxhash64("class"), blocks_)
    dealt = (members.withColumn("ours", ours.cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), (blocks_ - 1).cast("int"))))
             .select("key", F.least("ours", "other").alias("low"), F.greatest("ours", "other").alias("high"), "ours",
                     "class", "component", "n_shingles", "bitmap", "earliest"))
    place = ["key", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            at = np.stack([held[c].to_numpy() for c in place])
            last = np.flatnonzero((at != at[:, -1:]).any(axis=0))
            done = int(last[-1]) + 1 if len(last) else 0  # the last place may go on in the next batch
            yield from _allowed_pairs(held.slice(0, done), place, closest)
            held = held.slice(done)
        if held is not None:
            yield from _allowed_pairs(held, place, closest)

    return (dealt.repartition(*place).sortWithinPartitions(*place)
            .mapInArrow(compare, "a long, b long, n_a long, n_b long"))


def _allowed_pairs(rows: pa.Table, place: list[str], closest: bool, at_once: int = 200_000) -> Iterator[pa.RecordBatch]:
    """The allowed pairs among rows with equal ``place``, which follow each other; tries ``at_once`` pairs at a time."""
    if rows.num_rows < 2:
        return
    at = np.stack([rows[c].to_numpy() for c in place])
    names, parts, sizes, ours = (rows[c].to_numpy() for c in ("class", "component", "n_shingles", "ours"))
    # without a sign, as NumPy counts the bits of the absolute value
    bits = rows["bitmap"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(names), -1)
    earliest = rows["earliest"].combine_chunks().flatten().to_numpy().reshape(len(names), -1)
    inside = at[1] == at[2]
    border = np.append(np.flatnonzero((at[:, 1:] != at[:, :-1]).any(axis=0)) + 1, len(names))
    later = border[np.searchsorted(border, np.arange(len(names)), side="right")] - np.arange(len(names)) - 1
    before = np.cumsum(later) - later
    first = 0
    while first < len(names):
        end = max(first + 1, int(np.searchsorted(before, before[first] + at_once)))
        count = later[first:end]
        a = np.repeat(np.arange(first, end), count)
        b = a + 1 + np.arange(len(a)) - np.repeat(before[first:end] - before[first], count)
        small, large = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
        fit = (parts[a] != parts[b]) & (inside[a] | (ours[a] != ours[b])) & (100 * small >= 80 * large)
        a, b = a[fit], b[fit]
        differ = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
        fit = 9 * differ <= sizes[a] + sizes[b]
        a, b, differ = a[fit], b[fit], differ[fit]
        before_now, others, met = earliest[a] < at[0][a][:, None], earliest[b], np.zeros(len(a), bool)
        for i in range(earliest.shape[1]):
            met |= (before_now[:, i: i + 1] & (earliest[a, i][:, None] == others)).any(axis=1)
        a, b, differ = a[~met], b[~met], differ[~met]
        if closest:
            order = np.lexsort((differ, a))
            order = order[np.unique(a[order], return_index=True)[1]]
            a, b = a[order], b[order]
        a, b = np.where(names[a] < names[b], a, b), np.where(names[a] < names[b], b, a)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (names[a], names[b], sizes[a], sizes[b])],
                                         ["a", "b", "n_a", "n_b"])
        first = end


def _linked(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """The pairs (a, b) whose summed partial overlaps reach 80 per cent of their union."""
    part = lambda side: fragments.select(F.col("class").alias(side), "fragment", F.col("shingles").alias(f"of_{side}"))
    overlap = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(part("a"), "a").join(part("b"), ["b", "fragment"])
            .groupBy("a", "b", "n_a", "n_b").agg(F.sum(overlap).alias("shared"))
            .where("100 * shared >= 80 * (n_a + n_b - shared)").select("a", "b"))


def _components(docs: DataFrame) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    documents = stored(_classes(docs), "classes")
    holder = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "copy")
    sizes = stored(documents.where("class is not null").groupBy("class").agg(
        F.min("n_shingles").alias("n_shingles"), F.min(holder).alias("holder"), (F.count(F.lit(1)) > 1).alias("several"),
        F.first("bitmap").alias("bitmap")), "sizes")
    crowded = Window.partitionBy("class").orderBy(F.desc("members"), "key")
    skipped = F.when(F.col("n_shingles") < SPARING, 0).otherwise(F.floor(F.col("n_shingles") / 24))
    kept = (_meetings(docs).join(sizes.select("class", "n_shingles"), "class")
            .withColumn("place", F.row_number().over(crowded)).where(F.col("place") > skipped))
    meetings = stored(kept.select("key", "class", "n_shingles"), "meetings")
    groups = meetings.groupBy("key").agg(F.min("class").alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1")
    tried = (meetings.join(groups, "key").where("class <> centre")
             .select(F.col("centre").alias("a"), F.col("class").alias("b"), "n").groupBy("a", "b").agg(F.max("n").alias("n")))
    tried = stored(tried, "tried")
    first = stored(_possible(tried.select("a", "b"), sizes), "pairs")
    # classes with a possible partner, now or among the other pairs of a larger meeting
    open_classes = first.unionByName(tried.where("n > 2"), allowMissingColumns=True).select(F.explode(F.array("a", "b")).alias("class"))
    wanted = open_classes.distinct().join(sizes, "class").select("holder.doc_id", "holder.copy", "several")
    fragments = _fragments(docs, wanted)

    found, tried = connected_components(_linked(first, fragments)), tried.select("a", "b")
    for closest in (True, False):
        labelled = (meetings.join(found.withColumnRenamed("node", "class"), "class", "left")
                    .withColumn("component", F.coalesce("component", "class")))
        mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                            F.count(F.lit(1)).alias("members")).where("low <> high and members > 2")
        members = stored(labelled.join(mixed.select("key", "members"), "key"), "members")
        apart = _alike_but_apart(members.join(sizes.select("class", "bitmap"), "class"), closest=closest)
        apart = stored(apart.distinct().join(tried, ["a", "b"], "left_anti"), "apart")
        tried = tried.unionByName(apart.select("a", "b"))
        stars = found.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))
        found = connected_components(stars.unionByName(_linked(apart, fragments)))

    named = documents.join(found.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    lowest = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(lowest, "component", "left").select(
        "doc_id", "copy", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Texts without words (or null) have no shingles and stand alone.  Repeated
    rows give repeated results; a null doc_id never names a component that has
    another id.
    """
    return _components(docs).drop("copy")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents whose id names their component, and those without an id, with all columns."""
    copy = F.xxhash64(F.col("text").cast("string"))
    gone = (_components(docs).where("doc_id <> component_id")
            .select(F.col("doc_id").alias("gone_id"), F.col("copy").alias("gone_copy")).distinct())
    return docs.join(gone, (docs["doc_id"] == gone["gone_id"]) & (copy == gone["gone_copy"]), "left_anti")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicates(table(spark, root, "documents"))

"""Benchmark questions that leaked into documents, also with other numbers or names.

Both sides are reduced to templates: numbers, units and names become typed
placeholders, all other words their lower-case form.  Windows of ``size``
template words are hash-joined, and a document holds a question when enough of
the question's windows occur in it.  The slots then tell copies from chance:
wherever the question repeats a value, the document must repeat one too, so
that "Ann has 3 apples, Ann eats 1" matches "Bob has 7 apples, Bob eats 2" but
not a text in which the two names differ.  Each copy in a document is judged
by itself, so several copies with different values do not hide each other.

A capital at the start of a sentence may or may not mean a name, so windows are
compared both with the word itself and with a name in its place.

A question of fewer than ``size`` words is one window.  With fewer than two
words outside its slots, only its verbatim copies count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundhum.llm.words import blocks, mix, window_hashes, windows_in_rows, word_column, word_hashes, text_bytes
from groundhum.sources.tables import table

LEAKS = "doc_id long, item_id long, share double, reworded boolean"

# Units of measure and currency that may be exchanged in a rewritten question.
UNITS = {"mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "yards", "mile", "miles", "meter", "meters", "metre",
         "metres", "kilometers", "kilometres", "mg", "g", "kg", "gram", "grams", "kilograms", "ounces", "pound", "pounds",
         "tons", "ml", "l", "liter", "liters", "litre", "litres", "gallons", "second", "seconds", "minute", "minutes",
         "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years", "percent", "%", "cent",
         "cents", "dollar", "dollars", "euro", "euros", "degrees", "volts", "watts", "joules", "newtons", "hz"}
# Words that often open a sentence and are not names.
OPENERS = set("""a an the this that these those what which who whom whose when where why how if in on at by for from to of
with after before during while since is are was were do does did can could will would should has have had there it he she
they we you i his her its their our your my each every all some one two three and but or so then
le la les un une des que qui quel quelle comment pourquoi quand si dans der die das ein eine wer wie wo wann warum
welche welcher welches wenn el los las una qué quién cuál cómo dónde cuándo en""".split())
NUMBER = re.compile(r"[^\w]*\d[\d.,:/]*[^\w]*")


class Templates:
    """Template words, and slot values, of the rows of an Arrow text column."""

    def __init__(self, column: pa.Array):
        words, self.firsts = word_column(column)
        words = words.dictionary_encode()
        distinct, which = words.dictionary.to_pylist(), words.indices.to_numpy()
        bare = [w.strip(".,;:!?\"'()[]{}«»„“”…") for w in distinct]
        kind = np.array([1 if NUMBER.fullmatch(w) else 2 if b.lower() in UNITS else 3 if b[:1].isupper() else 0
                         for w, b in zip(distinct, bare)], np.int8)
        ends = np.array([w.rstrip("\"')]»“”")[-1:] in (".", "!", "?", ":") for w in distinct], bool)
        data, at = text_bytes(pa.array([b.lower() for b in bare], pa.string()))
        plain = mix(_row_hashes(data, at))
        kind, first = kind[which], np.zeros(len(which) + 1, bool)
        first[self.firsts] = True
        # a capital at the start of a sentence says nothing about a name
        opening = first[:-1] | np.concatenate(([True], ends[which][:-1]))[: len(which)]
        common = np.array([b.lower() in OPENERS for b in bare], bool)
        self.opener = (kind == 3) & opening & ~common[which]
        kind = np.where((kind == 3) & opening, 0, kind)
        self.values, self.slot = plain[which], (kind > 0) | self.opener
        self.words = np.where(kind > 0, mix(kind.astype(np.uint64)), self.values)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Word position and fingerprint of every window that lies in one row.

        Windows with possible names at the start of a sentence come twice, the second time with names there.
        """
        at = windows_in_rows(self.firsts, size)
        if not len(at):
            return at, np.zeros(0, np.uint64)
        openers = np.concatenate(([0], np.cumsum(self.opener)))
        twice = at[openers[at + size] > openers[at]]
        named = np.where(self.opener, mix(np.full(1, 3, np.uint64)), self.words)
        return (np.concatenate((at, twice)),
                np.concatenate((window_hashes(self.words, size)[at], window_hashes(named, size)[twice])))


def _row_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A fingerprint per row; empty rows get zero."""
    out, full = np.zeros(len(offsets) - 1, np.uint64), np.diff(offsets) > 0
    out[full] = word_hashes(data, offsets[:-1][full], offsets[1:][full])
    return out


def readings(asked: np.ndarray, given: np.ndarray, equal: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Ways to read the hits of one question in one document as a single copy, the fullest first.

    ``asked`` and ``given`` are the word positions of each hit in the question and
    the document, ``equal`` its number of equal words.  A reading takes each window
    of the question once, where it lies nearest to a common start of the copy: from
    the whole document, from about ``length`` words, or without any shift.
    """
    order = np.argsort(given - asked, kind="stable")
    shift = (given - asked)[order]
    starts, first, count = np.unique(shift, return_index=True, return_counts=True)
    best = np.lexsort((-np.add.reduceat(equal[order], first), -count))
    for reach in (int(given.max()) + length, length // 2):
        done = np.zeros(len(starts), bool)
        for start in best.tolist():
            if done[start]:
                continue
            low, high = np.searchsorted(starts, (starts[start] - reach, starts[start] + reach + 1))
            done[low:high] = True
            near = order[first[low]: first[high - 1] + count[high - 1]]
            near = near[np.lexsort((np.abs(given[near] - asked[near] - starts[start]), asked[near]))]
            yield near[np.concatenate(([True], asked[near][1:] != asked[near][:-1]))]
    for start in best.tolist():
        yield order[first[start]: first[start] + count[start]]


class Questions:
    """The windows of some benchmark items, sorted by fingerprint."""

    def __init__(self, items: pa.Table, size: int):
        self.ids = items["item_id"].combine_chunks() if items.num_rows else pa.array([], pa.int64())
        self.made = Templates(items["text"].combine_chunks() if items.num_rows else pa.array([], pa.string()))
        lengths = np.diff(self.made.firsts)
        self.size, self.widths = size, np.minimum(lengths, size)
        self.windows = lengths - self.widths + 1
        self.sizes = np.unique(self.widths[lengths > 0]).tolist()
        found = []
        for width in self.sizes:
            at, prints = self.made.windows(width)
            item = np.searchsorted(self.made.firsts, at, side="right") - 1
            own = self.widths[item] == width
            found.append((prints[own], at[own], item[own]))
        prints, at, item = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        order = np.argsort(prints, kind="stable")
        self.prints, self.at, self.item = prints[order].astype(np.uint64), at[order], item[order]

    def found_in(self, column: pa.Array, least_share: float) -> list[tuple[int, int, float, bool]]:
        """Row, item, share of the item's windows and whether its slots were filled anew, for every leak."""
        made, hits = Templates(column), []
        for width in self.sizes:
            at, prints = made.windows(width)
            low, high = np.searchsorted(self.prints, prints, "left"), np.searchsorted(self.prints, prints, "right")
            count = high - low
            other = np.repeat(low - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
            own = self.widths[self.item[other]] == width
            hits.append((np.repeat(at, count)[own], self.at[other][own], self.item[other][own]))
        if not sum(len(h[0]) for h in hits):
            return []
        given, asked, item = (np.concatenate(c) for c in zip(*hits))
        row = np.searchsorted(made.firsts, given, side="right") - 1
        order = np.lexsort((asked, given, item, row))
        given, asked, item, row = (c[order] for c in (given, asked, item, row))
        new = np.ones(len(row), bool)
        new[1:] = (given[1:] != given[:-1]) | (asked[1:] != asked[:-1])
        given, asked, item, row = (c[new] for c in (given, asked, item, row))
        border = np.flatnonzero((row[1:] != row[:-1]) | (item[1:] != item[:-1])) + 1
        out = []
        for first, end in zip([0, *border.tolist()], [*border.tolist(), len(row)]):
            r, i = int(row[first]), int(item[first])
            a, g, windows = asked[first:end], given[first:end], int(self.windows[i])
            if len(np.unique(a)) / windows < least_share:
                continue
            words = np.arange(self.widths[i])
            equal = (self.made.values[a[:, None] + words] == made.values[g[:, None] + words]).sum(axis=1)
            for taken in readings(a, g, equal, windows + len(words) - 1):
                if len(taken) / windows < least_share:
                    continue
                anew = self._filled_anew(made, (a[taken][:, None] + words).ravel(), (g[taken][:, None] + words).ravel(),
                                         len(words) < self.size)
                if anew is not None:
                    out.append((r, i, len(taken) / windows, anew))
                    break
        return out

    def _filled_anew(self, made: Templates, a: np.ndarray, g: np.ndarray, short: bool) -> bool | None:
        """Whether slots have other values at the words ``g`` than at ``a``; None if they do not fit together."""
        asked, given, slot = self.made.values[a], made.values[g], self.made.slot[a]
        # an unchanged word at the start of a sentence is a slot only if it is a name elsewhere
        free = slot & ~(self.made.opener[a] & (asked == given))
        slot &= free | np.isin(asked, asked[free]) | np.isin(given, given[free])
        slots = np.unique(np.stack((asked, given), 1)[slot], axis=0)
        anew = bool((slots[:, 0] != slots[:, 1]).any())
        if len(slots) > 1.25 * min(len(np.unique(slots[:, k])) for k in (0, 1)) or (short and anew and (~slot).sum() < 2):
            return None
        return anew


def _question_parts(items: DataFrame, size: int, part_chars: int) -> Iterator[Questions]:
    """The benchmark in parts of about ``part_chars`` characters, each small enough for every task's memory."""
    items = items.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + total // part_chars
    for part in range(parts):
        yield Questions(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow(), size)


def leaks(docs: DataFrame, items: DataFrame, size: int = 8, least_share: float = 0.5,
          part_chars: int = 20_000_000) -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, share of windows, reworded.

    Null and empty texts hold nothing; repeated rows are reported one by one.
    A larger benchmark than ``part_chars`` is joined in several passes.
    """
    def search(questions: Questions):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches, "text"):
                found = questions.found_in(batch["text"], least_share)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array([f[0] for f in found], pa.int64())),
                     questions.ids.take(pa.array([f[1] for f in found], pa.int64())),
                     pa.array([f[2] for f in found], pa.float64()), pa.array([f[3] for f in found], pa.bool_())],
                    ["doc_id", "item_id", "share", "reworded"])
        return run

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    out = None
    for questions in _question_parts(items, size, part_chars):
        found = docs.mapInArrow(search(questions), LEAKS)
        out = found if out is None else out.unionByName(found)
    return out


def drop_leaks(docs: DataFrame, items: DataFrame, size: int = 8, least_share: float = 0.5,
               part_chars: int = 20_000_000) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    def clean(questions: Questions):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches, "text"):
                keep = np.ones(batch.num_rows, bool)
                keep[[f[0] for f in questions.found_in(batch["text"], least_share)]] = False
                yield batch.filter(pa.array(keep))
        return run

    for questions in _question_parts(items, size, part_chars):
        docs = docs.mapInArrow(clean(questions), docs.schema)
    return docs


def leaked_questions(spark: SparkSession, root: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))

"""Shuffling many small numbers as a few packed columns.

Tasks sort their fingerprints into parts and send each part as one row of
packed arrays; the receiving tasks see each fingerprint's records together.
The number of parts follows ``spark.sql.shuffle.partitions``, so what a task
receives does not grow with the corpus on a cluster set up for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundhum.llm.memory import give_back

PACKED = "part int, keys binary, {}"


def pack_planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second bytes and so on: small numbers then compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def unpack_planes(packed: bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(raw.T).view(kind).ravel()


class Sender:
    """Collects (key, values...) records of one task and packs them by part, in key order."""

    def __init__(self, parts: int, names: list[str], pool: int = 1_500_000):
        self.parts, self.names, self.pool = parts, names, pool
        self.held: list[tuple[np.ndarray, ...]] = []
        self.count = 0

    def add(self, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.held.append(columns)
        self.count += len(columns[0])
        if self.count >= self.pool:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if not self.count:
            return
        columns = [np.concatenate(c) for c in zip(*self.held)]
        self.held, self.count = [], 0
        order = np.argsort(columns[0])
        keys, *values = (c[order] for c in columns)
        # keys are fingerprints, so their top bits deal them out evenly
        part = (keys >> np.uint64(40)) * np.uint64(self.parts) >> np.uint64(24)
        borders = np.searchsorted(part, np.arange(self.parts + 1, dtype=np.uint64))
        full = np.flatnonzero(np.diff(borders)).tolist()
        steps = [np.diff(keys[borders[i]: borders[i + 1]], prepend=np.uint64(0)) for i in full]
        yield pa.RecordBatch.from_arrays(
            [pa.array(full, pa.int32()), pa.array([pack_planes(x) for x in steps], pa.binary())]
            + [pa.array([pack_planes(v[borders[i]: borders[i + 1]]) for i in full], pa.binary()) for v in values],
            ["part", "keys", *self.names])


def meet(sent: DataFrame, types: dict[str, type],
         together: Callable[..., Iterator[pa.RecordBatch]], schema: str, at_once: bool = False) -> DataFrame:
    """Calls ``together(keys, values...)`` with all records of some parts, sorted by key.

    With ``at_once`` it is called once per task, with an iterator over such parts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[list[np.ndarray]]] = {}
        for batch in batches:
            arrays = [[unpack_planes(v, t) for v in batch[name].to_pylist()] for name, t in types.items()]
            arrays[0] = [np.cumsum(steps, dtype=np.uint64) for steps in arrays[0]]
            for i, part in enumerate(batch["part"].to_pylist()):
                held.setdefault(part, []).append([a[i] for a in arrays])

        def sorted_parts() -> Iterator[list[np.ndarray]]:
            for part in list(held):
                columns = [np.concatenate(c) for c in zip(*held.pop(part))]
                order = np.argsort(columns[0], kind="stable")
                yield [c[order] for c in columns]

        if at_once:
            yield from together(sorted_parts())
        else:
            for columns in sorted_parts():
                yield from together(*columns)
        give_back()

    # a stated number, so that small partitions are not joined into large ones
    return sent.repartition(parts_of(sent) // 4, "part").mapInArrow(run, schema)


def parts_of(df: DataFrame) -> int:
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


FACTORS = (0x2C1B3C6D, 0x297A2D39)  # odd numbers below 2^31, so that products of 32-bit numbers stay below 2^63


def home(ids: np.ndarray, groups: int) -> np.ndarray:
    """The group of each document, spread evenly also when ids come in strides."""
    h = ids.view(np.uint64)
    h = (h ^ (h >> np.uint64(32))) & np.uint64(0xFFFFFFFF)
    for factor in FACTORS:
        h = (h * np.uint64(factor)) & np.uint64(0xFFFFFFFF)
        h ^= h >> np.uint64(15)
    return (h % np.uint64(groups)).astype(np.int64)


def home_column(groups: int) -> Column:
    """:func:`home` of ``doc_id`` in Spark; rows without an id are spread by their ``text``."""
    h = F.coalesce("doc_id", F.xxhash64("text"))
    h = h.bitwiseXOR(F.shiftrightunsigned(h, 32)).bitwiseAND(F.lit(0xFFFFFFFF))
    for factor in FACTORS:
        h = (h * F.lit(factor)).bitwiseAND(F.lit(0xFFFFFFFF))
        h = h.bitwiseXOR(F.shiftrightunsigned(h, 15))
    return F.pmod(h, F.lit(groups)).cast("int")

"""Exact duplicate documents, found by sorting their contents.

The rows are range-partitioned by the start of their normalised text, then its
digest, at sampled splitters and sorted there, so that equal texts become
neighbours.  Spark's window operator then walks the sorted rows and compares each
whole text with the one before it.  Splitters stay short however long the texts
are.  Only DataFrame functions are used.

A text with more than ``split_rows`` copies is spread over several ranges, so
no task receives a whole hot group; the size and survivor of such a group come
from a count by digest, which also names the hot texts in the first place.

Texts are equal when they are identical after lower-casing A to Z; null counts
as empty.  The row with the largest ``doc_id`` stays, and of several rows with
that same id exactly one.  A null id ranks below every other.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groundhum.session import small_join
from groundhum.sources.tables import table

START = 32  # characters of a text that its place in the sort depends on first

# The survivor and size of each document's group of equal texts.
COPY_GROUPS_SQL = """
WITH normal AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY body) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       row_number() OVER (PARTITION BY body ORDER BY doc_id DESC) = 1 AS kept,
       sha256(body) AS text_sha256
FROM normal
"""


def normal_text(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _grouped(docs: DataFrame, split_rows: int) -> DataFrame:
    """Rows ``doc`` (the whole input row) with keep_id, group_size, kept and text_sha256."""
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"))
    rows = rows.withColumn("text_sha256", F.sha2(normal_text(F.col("doc.text")), 256))
    hot = (rows.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("hot_size"), F.max("doc.doc_id").alias("hot_keep"))
           .where(F.col("hot_size") > split_rows))
    rows = small_join(rows, hot, "text_sha256", "left")
    parts = F.ceil(F.col("hot_size") / split_rows)
    rows = (rows.withColumn("body", normal_text(F.col("doc.text")))
            .withColumn("part", F.coalesce(F.pmod(F.xxhash64("doc.doc_id"), parts), F.lit(0))))
    rows = rows.withColumn("start", F.substring("body", 1, START))
    place = ["start", "text_sha256", "part"]
    equal = Window.partitionBy(*place, "body")
    ordered = equal.orderBy(F.col("doc.doc_id").desc_nulls_last())
    return (rows.repartitionByRange(*place)
            .withColumn("rank", F.row_number().over(ordered))
            .withColumn("repeat", F.lag(F.struct("doc.doc_id")).over(ordered) == F.struct("doc.doc_id"))
            .withColumn("keep_id", F.coalesce("hot_keep", F.first("doc.doc_id").over(ordered)))
            .withColumn("group_size", F.coalesce("hot_size", F.count(F.lit(1)).over(equal)))
            .withColumn("kept", F.when(F.col("hot_size").isNull(), F.col("rank") == 1)
                        .otherwise(F.col("doc.doc_id").eqNullSafe(F.col("keep_id"))
                                   & ~F.coalesce("repeat", F.lit(False)))))


def copy_groups(docs: DataFrame, split_rows: int = 1_000) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256 (of the normalised text)."""
    return (_grouped(docs.select("doc_id", "text"), split_rows)
            .select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def drop_copies(docs: DataFrame, split_rows: int = 1_000) -> DataFrame:
    """The documents that stay, with all their columns."""
    return _grouped(docs, split_rows).where("kept").select("doc.*")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Copy groups of the ``documents`` table."""
    return copy_groups(table(spark, root, "documents"))

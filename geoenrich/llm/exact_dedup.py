"""Exact duplicates: documents whose texts are equal once white space is deleted.

Copies are put together in three steps, and each compares whole texts, never hashes alone.
Every task first reduces the copies in its own part of the table to one row. The rows of one
text are then merged in up to ``salts`` groups, so that a text with very many copies is spread
over as many tasks. Last, the winners of those groups are merged into one row per text.
Documents find their row by the SHA-256 digest of their text, which is part of the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters that make no difference between texts.
WHITE_SPACE = " \t\n\v\f\r"


def without_white_space(text: Column) -> Column:
    """The text without any of :data:`WHITE_SPACE`; empty for null."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _digest(content: Column) -> Column:
    # SHA-256 of a text is never null. Saying so keeps joins from hashing it once more to filter nulls.
    return F.coalesce(F.sha2(content, 256), F.lit(""))


def exact_duplicates(docs: DataFrame, salts: int = 64) -> DataFrame:
    """The group of every row of ``docs`` (``doc_id``, ``text``) and the document that stays of it.

    Of equal texts, the one with the most characters before white space was deleted stays,
    then the one with the smallest id. Returns ``doc_id``, ``keep_id``, ``group_size`` (rows
    with that text), ``kept`` and ``text_sha256`` for each row; other columns are ignored.

    Null texts count as empty, and texts of white space alone equal them. A row without an id
    stays only if no row of its group has one. Rows that repeat the id and text of the row
    that stays are one document and are all marked as kept. An empty table gives no rows.
    """
    content = without_white_space(F.col("text"))
    rank = F.struct(
        F.col("doc_id").isNotNull().alias("has_id"),
        F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"),
        F.bitwise_not(F.col("doc_id").cast("long")).alias("smaller_id"),
    )
    texts = docs.select(content.alias("content"), rank.alias("rank")).select(
        F.xxhash64("content").alias("hash"), F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"), "content", "rank"
    )
    merged = texts.groupBy("hash", "salt", "content").agg(F.max("rank").alias("rank"), F.count(F.lit(1)).alias("size"))
    groups = (
        merged.groupBy("hash", "content")
        .agg(F.max("rank").alias("rank"), F.sum("size").alias("group_size"))
        .select(_digest(F.col("content")).alias("text_sha256"), F.bitwise_not("rank.smaller_id").alias("keep_id"), "group_size")
    )
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _digest(content).alias("text_sha256"))
    return rows.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )

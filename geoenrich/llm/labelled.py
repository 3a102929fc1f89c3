"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, each: int, most_characters: int) -> pd.DataFrame:
    """Up to ``each`` documents of either label as ``text`` (bytes) and ``label``, picked by a hash of their ids.

    Longer texts than ``most_characters`` and rows without text, id or label are not
    picked. The sample is the same for the same tables, however they are stored.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1)).distinct()
    short = docs.where(F.length("text") <= most_characters).select("doc_id", "text")
    picked = [
        known.where(F.col("label") == value).join(short.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(each)
        for value in (0, 1)
    ]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    rows = short.join(chosen, "doc_id").select("doc_id", F.col("text").cast("binary").alias("text"), "label").toPandas()
    return rows.sort_values(["doc_id", "label", "text"])[["text", "label"]].reset_index(drop=True)

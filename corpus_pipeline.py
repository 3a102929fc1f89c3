"""From raw documents to training sequences, stage by stage.

Each stage takes the documents that the one before it kept and is written as Parquet in
the session's shared folder before the next one reads it, so a lost executor never costs
more than one stage. The stages before the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm.jobs import SEQUENCE_TOKENS, tokenizer_file
from geoenrich.llm.packing import added_tokens, pack, token_pieces
from geoenrich.llm.quality import fit_quality, quality_score
from geoenrich.llm.simhash import first_of_near_duplicates
from geoenrich.llm.substring import remove_repeated_passages
from geoenrich.llm.toxicity import fit_toxicity, toxicity_score
from geoenrich.sources.tables import read_table
from geoenrich.storage import new_work_dir


def _bound_batches(spark: SparkSession) -> None:
    """Keep what a Python worker gets at once to a few megabytes, however long the texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity model, learned from all labels, scores under 0.5.

    Null and empty texts are not toxic, and without any labels all documents stay.
    """
    _bound_batches(spark)
    model = fit_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(spark, F.col("text"), model) < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality model, learned from all labels, scores 0.5 or more.

    Null texts are judged as empty ones, and without any labels all documents stay.
    """
    _bound_batches(spark)
    model = fit_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(spark, F.col("text"), model) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that of the smallest id."""
    _bound_batches(spark)
    return first_of_near_duplicates(docs, shingle_words=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words that stand earlier; texts without any keep their white space.

    Rows without an id or text stay as they are. ``n_chars`` follows the text.
    """
    _bound_batches(spark)
    # Rows travel as one column, so that theirs can't clash with those that the operator adds.
    found = remove_repeated_passages(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text"), window_words=20)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    new = {"text": text, "n_chars": F.char_length(text)}
    return found.select(*[new.get(f.name, F.col("row")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut texts into token pieces and give each its place in a training sequence, with its token ids.

    ``ids`` are little-endian unsigned 32-bit integers. Null texts count as empty and have
    an end token alone.
    """
    _bound_batches(spark)
    added = added_tokens(tokenizer_file("byte_bpe_50k.json"))
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"), added, SEQUENCE_TOKENS)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "ids"), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces: their places and token ids."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

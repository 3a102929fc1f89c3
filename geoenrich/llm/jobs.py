"""Corpus jobs over a folder of tables: ``documents`` and ``embeddings`` with their labels.

Every job takes the session and the folder and returns one row per document, vector
or piece, with digests of texts and token ids in place of the texts themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm import bpe, licenses, packing
from geoenrich.llm.embeddings import near_duplicate_vectors
from geoenrich.llm.exact_dedup import exact_duplicates
from geoenrich.llm.fill_in_middle import fill_in_middle, restored
from geoenrich.llm.labelled import fold
from geoenrich.llm.language_model import score_texts
from geoenrich.llm.order_minhash import compare_with_next
from geoenrich.llm.quality import fit_quality, quality_score
from geoenrich.llm.simhash import near_duplicates
from geoenrich.llm.substring import remove_repeated_passages
from geoenrich.llm.toxicity import fit_toxicity, toxicity_score
from geoenrich.llm.vector_codes import codebooks_sha256, compress_vectors
from geoenrich.sources.tables import read_table

SEQUENCE_TOKENS = 2048


def tokenizer_file(name: str) -> bytes:
    """A vocabulary file from the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document when passages of 20 words that stand earlier are cut."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents"), window_words=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over 3-word shingles are linked within 2 bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 2048 tokens."""
    added = packing.added_tokens(tokenizer_file("byte_bpe_50k.json"))
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), added, SEQUENCE_TOKENS)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests, SEQUENCE_TOKENS)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = read_table(spark, data_dir, "documents").select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of each document, with the share of a notice that was found."""
    found = read_table(spark, data_dir, "documents").select("doc_id", licenses.scan(F.col("text")).alias("found")).select("doc_id", "found.*")
    starts, base = F.col("phrases.first_word"), F.col("phrases.label")
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        listed(base).alias("base_labels"),
        listed(F.concat(base, F.col("spans.label"))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.covered"), F.lit(0.0))).alias("score"),
    )


def _judged(docs: DataFrame, held_out, score) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; those with a checksum of 0 modulo 5 are kept from learning."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    return _judged(docs, held_out, toxicity_score(spark, F.col("text"), model))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; those with a checksum of 1 modulo 3 are kept from learning."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 3) == 1
    model = fit_quality(docs, labels.where(~held_out))
    return _judged(docs, held_out, quality_score(spark, F.col("text"), model))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label that are linked by cosines of 0.93 or more."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), least_cosine=0.93)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; those with a checksum of 2 modulo 7 are kept from learning."""
    return score_texts(read_table(spark, data_dir, "documents"), fold(F.col("doc_id"), 7) == 2)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit-sensitive fingerprints of every document, and their likeness to an edited and the next text."""
    return compare_with_next(read_table(spark, data_dir, "documents"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all vectors, with the squared error of each and of its label."""
    codes, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"))
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks_sha256(codebooks)).alias("codebooks_sha256"),
    )


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text but for white space, and the one of each that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document rearranged for filling in its middle, and of the text rebuilt from that."""
    docs = read_table(spark, data_dir, "documents")
    made = docs.select("doc_id", fill_in_middle(F.col("doc_id"), F.col("text")).alias("made")).select("doc_id", "made.*")
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )

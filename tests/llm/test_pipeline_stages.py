"""Every stage of the corpus pipeline on small made-up tables with odd rows and clashing columns."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from geoenrich.llm.jobs import SEQUENCE_TOKENS

PASSAGE = " ".join(f"shared{k}" for k in range(30))
EXTRA = ("runs", "n_words", "n_removed", "kept_text", "_id", "_row", "row", "version", "cut")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    random = np.random.default_rng(6)
    plain = lambda n: " ".join(f"w{k}" for k in random.integers(0, 500, n))
    texts = {k: f"{plain(50)}." for k in range(200)}
    for k in range(0, 200, 4):
        texts[k] += " you dolt"  # an invented insult for this test
    for k in range(1, 200, 4):
        texts[k] = texts[k].upper() + " !!! !!! !!!"
    texts |= {300: texts[2], 301: f"{plain(30)} {PASSAGE}", 302: f"{PASSAGE} {plain(30)}", 303: "", 304: None}
    rows = [(k, t, None if t is None else len(t), *[f"{c} {k}" for c in EXTRA]) for k, t in texts.items()]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, n_chars int, " + ", ".join(f"{c} string" for c in EXTRA)).write.parquet(f"{path}/documents.parquet")
    labels = [(k, int(k % 4 != 1), int(k % 4 == 0)) for k in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_clean_rows_whole(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = {r.doc_id: r for r in docs.collect()}
    stages = dict(corpus_pipeline.STAGES)

    def kept(name):
        found = stages[name](spark, docs, folder)
        assert found.schema == docs.schema
        assert stages[name](spark, docs.limit(0), folder).count() == 0
        return {r.doc_id: r for r in found.collect()}

    clean = {k for k in range(200) if k % 4 in (2, 3)}
    left = kept("toxicity")
    assert clean <= set(left) and len([k for k in left if k < 200 and k % 4 == 0]) <= 2
    assert all(left[k] == rows[k] for k in left)
    left = kept("quality")
    assert clean <= set(left) and len([k for k in left if k < 200 and k % 4 == 1]) <= 2
    assert all(left[k] == rows[k] for k in left)
    left = kept("near_duplicates")
    assert set(left) == set(rows) - {300, 304} and all(left[k] == rows[k] for k in left)
    left = kept("repeated_passages")
    assert left[302].text == rows[302].text[len(PASSAGE) + 1 :] and left[302].n_chars == len(left[302].text)
    assert left[300].text == "" and all(left[k] == rows[k] for k in set(rows) - {300, 302})
    assert all(left[302][c] == rows[302][c] for c in EXTRA)


def test_the_pipeline_returns_sequences_to_train_on(spark, folder):
    packed = corpus_pipeline.run(spark, folder).withColumn("end", F.col("offset") + F.col("length"))
    rows = packed.orderBy("sequence_id", "offset").collect()
    assert len({r.doc_id for r in rows}) == len(rows) > 90
    ends = {}
    for row in rows:
        assert row.offset == ends.get(row.sequence_id, 0) and len(row.ids) == 4 * row.length and row.ids[-4:] == b"\0\0\0\0"
        ends[row.sequence_id] = row.end
    assert max(ends.values()) <= SEQUENCE_TOKENS

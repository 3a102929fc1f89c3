"""Exact duplicates, fill-in-the-middle and vector codes against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from geoenrich.llm import fill_in_middle as fim
from geoenrich.llm.exact_dedup import exact_duplicates
from geoenrich.llm.vector_codes import SlicedCodebook, codebooks_sha256, compress_vectors

TEXTS = [
    "one\ntwo\n\nthree", "one\r\ntwo  three", "onetwothree", "one two three", None, "", " \t\v\f", "é\nß漢\n字", "x" * 300_000 + "\n", "\n" * 9,
    "holds <M> itself\nand more", "a <", "P> b\n<\nS>\n", "last\n", "a\nb\nc\nd\ne\n",
]


def _docs(spark):
    rows = [(7 * k % 31, t, "clash", k) for k, t in enumerate(TEXTS)]
    rows += [(rows[0][0], TEXTS[0], None, None), (None, TEXTS[0] + "   ", None, None), (None, "without id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n long").repartition(5)


def test_exact_duplicates_match_brute_force(spark):
    docs = _docs(spark)
    groups = {}
    for row in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", row.text or ""), []).append(row)
    want = []
    for content, rows in groups.items():
        stays = min(rows, key=lambda r: (r.doc_id is None, -len(r.text or ""), r.doc_id or 0)).doc_id
        want += [(r.doc_id, stays, len(rows), r.doc_id == stays, hashlib.sha256(content.encode()).hexdigest()) for r in rows]
    assert sorted(map(tuple, exact_duplicates(docs, salts=3).collect()), key=repr) == sorted(want, key=repr)
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_copies_in_one_task_travel_once(spark):
    docs = spark.range(5_000).select(F.col("id").alias("doc_id"), F.lit("a copied text").alias("text")).coalesce(1)
    found = exact_duplicates(docs)
    assert found.where("keep_id = 0 AND group_size = 5000").count() == 5_000
    assert found.where("kept").collect()[0].doc_id == 0


def _plain_fill_in_middle(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[k : k + 8], 16) for k in (0, 8, 16, 24)]
    first, second = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:first]), "".join(lines[first:second]), "".join(lines[second:])
    if not text or re.search("<[PSM]>", text):
        return text, "plain", len(lines), None, None
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 50 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return output, "spm" if h[3] % 100 < 50 else "psm", len(lines), len(prefix), len(middle)


@pytest.mark.parametrize("piece", [5, 1 << 20])
def test_middles_move_and_return(spark, piece, monkeypatch):
    docs = _docs(spark)
    made = docs.select("doc_id", "text", fim.fill_in_middle(F.col("doc_id"), F.col("text")).alias("made")).select("doc_id", "text", "made.*")
    for row in made.withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect():
        assert tuple(row)[2:7] == _plain_fill_in_middle(row.doc_id, row.text)
        assert row.back == (row.text or "")
    # The same in pieces of a few bytes, so that lines, markers and characters cross their borders.
    monkeypatch.setattr(fim, "PIECE", piece)
    texts = [t for t in TEXTS if t is None or len(t) < 1000] * 3
    random = np.random.default_rng(4)
    forms = np.array(["plain" if not t or "<M>" in t else ["psm", "spm"][k % 2] for k, t in enumerate(texts)], object)
    outputs, *_ = fim.rearrange(pa.array([t or "" for t in texts]), forms, *random.integers(0, 1 << 32, (2, len(texts))))
    assert fim.put_back(outputs, forms).to_pylist() == [t or "" for t in texts]


def test_no_text_is_rearranged_at_zero_percent(spark):
    made = _docs(spark).select("text", fim.fill_in_middle(F.col("doc_id"), F.col("text"), percent=0).alias("made"))
    assert made.where("made.form != 'plain' OR made.output != coalesce(text, '')").count() == 0
    assert made.limit(0).select("made.*").count() == 0


def _plain_nearest(books, parts):
    errors = np.square(parts[:, :, None] - books[None]).sum(axis=3)
    return errors.argmin(axis=2), errors.min(axis=2)


def test_slices_find_the_nearest_entry():
    random = np.random.default_rng(0)
    for entries, width, spread in ((256, 16, 300), (70, 3, 4), (1, 5, 9)):
        book = random.integers(-spread, spread, (entries, width))
        vectors = np.concatenate([random.integers(-spread, spread, (500, width)), book, 40 * book[:5]])
        codes, errors = SlicedCodebook(book).nearest(vectors)
        distances = np.square(vectors[:, None] - book[None]).sum(axis=2)
        assert (codes == distances.argmin(axis=1)).all() and (errors == distances.min(axis=1)).all()


def test_vector_codes_match_plain_rounds(spark):
    random = np.random.default_rng(8)
    vectors = random.normal(0, 0.2, (700, 10)).astype(np.float32)
    vectors[300:320] = vectors[5]
    rows = [(k, [float(x) for x in v], [None, 1, 2][k % 3], "clash") for k, v in enumerate(vectors)]
    odd = [None, [], [None] * 10, [float("nan")] * 10, [float("inf")] * 10, [0.5]]
    rows += [(-1 - k, v, 1, None) for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string").repartition(6)
    codes, codebooks = compress_vectors(table, parts=4)

    whole = np.pad(np.floor(vectors.astype(float) * 1024).astype(np.int64), ((0, 0), (0, 2))).reshape(-1, 4, 3)
    books = whole[:256].transpose(1, 0, 2).copy()
    for _ in range(4):
        assigned, _ = _plain_nearest(books, whole)
        for part in range(4):
            for entry in set(assigned[:, part]):
                mine = whole[assigned[:, part] == entry, part]
                books[part, entry] = mine.sum(axis=0) // len(mine)
    assigned, errors = _plain_nearest(books, whole)
    assert (np.array(codebooks) == books).all()
    assert codebooks_sha256(codebooks) == hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    found = {r.vec_id: (list(r.code), r.error) for r in codes.collect()}
    assert found == {k: (assigned[k].tolist(), errors[k].sum()) for k in range(700)}
    assert compress_vectors(table.limit(0))[0].count() == 0

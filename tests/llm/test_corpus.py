"""Corpus operators against plain versions on small made-up texts and vectors."""

from __future__ import annotations

import hashlib
import math
import struct
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from geoenrich.llm import embeddings, licenses
from geoenrich.llm.embeddings import near_duplicate_vectors
from geoenrich.llm.labelled import fold
from geoenrich.llm.language_model import DEPTH, _run_buckets, score_texts
from geoenrich.llm.order_minhash import compare_with_next, likeness, with_signature
from geoenrich.llm.quality import fit_quality, quality_score
from geoenrich.llm.simhash import fingerprint_of, near_duplicates
from geoenrich.llm.substring import remove_repeated_passages
from geoenrich.llm import toxicity
from geoenrich.llm.toxicity import ToxicityModel, fit_toxicity, read_windows, toxicity_score

PASSAGE = " ".join(f"shared{k}" for k in range(30))


@pytest.fixture(scope="module")
def docs(spark):
    random = np.random.default_rng(5)
    plain = lambda n: " ".join(f"w{k}" for k in random.integers(0, 400, n))
    texts = [plain(60) for _ in range(20)]
    texts += [texts[0], texts[1] + " end", f"{plain(9)} {PASSAGE} {plain(9)}", f"{PASSAGE}\n\n{plain(5)}", "x " * 70, None, "", " \t", "One", plain(5000)]
    rows = [(k, t, "clash", None) for k, t in enumerate(texts)] + [(3, texts[3], "clash", None), (None, texts[4], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, component_id string")


def _texts(docs):
    return {r.doc_id: (r.text or "").encode() for r in docs.where("doc_id IS NOT NULL").collect()}


def test_repeated_passages_match_brute_force(docs):
    first, want = {}, {}
    for doc_id, text in sorted(_texts(docs).items()):
        words = text.split()
        gone = np.zeros(len(words), bool)
        for k in range(len(words) - 19):
            if first.setdefault(tuple(words[k : k + 20]), (doc_id, k)) != (doc_id, k):
                gone[k : k + 20] = True
        want[doc_id] = (len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    found = remove_repeated_passages(docs.withColumn("runs", F.lit("clash")), sketch_bits=12).collect()
    assert len(found) == docs.count()
    for row in found:
        if row.doc_id is not None:
            assert (row.n_words, row.n_removed, row.kept_text) == want[row.doc_id]


def test_near_duplicates_match_all_pairs(docs):
    prints = {i: fingerprint_of(t, 3) for i, t in _texts(docs).items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    for row in near_duplicates(docs).where("doc_id IS NOT NULL").collect():
        assert (int(row.fingerprint, 16), row.component_id) == (prints[row.doc_id], group[row.doc_id])
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    text = lambda k: " ".join(f"w{k}x{n}" for n in range(40))
    rows = [(1, text(1)), (1, text(1)), (2, text(1)), (3, text(2)), (3, text(3)), (None, text(3)), (None, text(4)), (None, text(4)), (None, text(5))]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    want = [(1, text(1)), (3, text(2)), (3, text(3)), (None, text(4)), (None, text(5))]
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == want


def test_vectors_match_all_pairs(spark):
    random = np.random.default_rng(1)
    base = random.standard_normal((40, 8))
    near = np.concatenate([base, base[:20] + 0.1 * random.standard_normal((20, 8)), base[:5]])
    rows = [(k, [float(x) for x in v], k % 2 if k < 40 else (k - 40) % 20 % 2) for k, v in enumerate(near)]
    odd = [(900, None, 0), (901, [0.0] * 8, 0), (902, [None] * 8, 0), (903, [float("nan")] * 8, 1), (904, rows[0][1], None), (905, [1.0], 0)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    for k in range(len(rows)):
        assert found[k].n_links == linked[k].sum() - 1
        assert found[k].component_id <= np.flatnonzero(linked[k])[0]
    assert all(found[k].n_links == 0 and found[k].component_id == k and found[k].kept for k in range(900, 906))


@pytest.mark.parametrize("dimensions", [4, 8, 64])
def test_links_across_cells_and_blocks(spark, dimensions, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_ROWS", 60)
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 40)
    random = np.random.default_rng(dimensions)
    base = random.standard_normal((300, dimensions))
    near = np.concatenate([base, *[base[:150] + 0.3 * random.standard_normal((150, dimensions)) for _ in range(2)]])
    label = np.arange(len(near)) % 150 % 2
    found = near_duplicate_vectors(spark.createDataFrame([(k, v.tolist(), int(n)) for k, (v, n) in enumerate(zip(near, label))], "vec_id long, embedding array<double>, label int"))
    found = {r.vec_id: r for r in found.collect()}
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    group = np.arange(len(near))
    while (group != (group := np.where(linked, group, len(near)).min(axis=1))).any():
        pass
    counts = np.array([found[k].n_links for k in range(len(near))])
    assert (counts <= linked.sum(axis=1) - 1).all() and counts.sum() >= 0.99 * (linked.sum() - len(near)) > 100
    assert np.mean([found[k].component_id == group[k] for k in range(len(near))]) > 0.98


def test_likelihoods_use_the_counts_of_training_texts(docs):
    unique = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    found = {r.doc_id: r for r in score_texts(unique, F.col("doc_id") % 7 == 2).collect()}
    counts = Counter()
    for doc_id, text in _texts(docs).items():
        if doc_id % 7 != 2:
            counts.update([*text.lower().split(), b""])
    total = sum(counts.values())
    for doc_id, text in _texts(docs).items():
        tokens, row = [*text.lower().split(), b""], found[doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens))
        assert row.score < 0


def test_likelihoods_mix_every_depth_of_context(spark):
    texts = [b"abracadabra", b"Abba ab", "é aé".encode(), b"", b"cab"]
    counts = Counter()

    def steps(text):
        data = b"\0" * DEPTH + text.lower() + b"\xff"
        for at in range(DEPTH, len(data)):
            bits = f"{data[at]:08b}"
            yield from ((bits[:k], data[at - DEPTH : at], int(bits[k])) for k in range(8))

    for text in texts[:-1]:
        for before, context, bit in steps(text):
            counts.update((before, context[DEPTH - d :], bit) for d in range(DEPTH + 1))
    seen = {(before, context[DEPTH - d :]) for text in texts for before, context, _ in steps(text) for d in range(DEPTH + 1)}

    def own(node):
        zeros, ones = counts[*node, 0], counts[*node, 1]
        return math.gamma(zeros + 0.5) * math.gamma(ones + 0.5) / math.gamma(zeros + ones + 1) / math.pi

    def mixed(node):
        if len(node[1]) == DEPTH:
            return own(node)
        return (own(node) + math.prod(mixed(n) for n in seen if n[0] == node[0] and len(n[1]) == len(node[1]) + 1 and n[1][1:] == node[1])) / 2

    def one(before, context, depth=0):
        node = before, context[DEPTH - depth :]
        estimate = (counts[*node, 1] + 0.5) / (counts[*node, 0] + counts[*node, 1] + 1)
        if depth == DEPTH:
            return estimate
        share = own(node) / 2 / mixed(node)
        return share * estimate + (1 - share) * one(before, context, depth + 1)

    table = spark.createDataFrame([(k, t.decode()) for k, t in enumerate(texts)], "doc_id long, text string")
    for row in score_texts(table, F.col("doc_id") == len(texts) - 1).collect():
        ones = [(one(before, context), bit) for before, context, bit in steps(texts[row.doc_id])]
        assert row.score == pytest.approx(sum(math.log10(p if bit else 1 - p) for p, bit in ones), rel=1e-5)


def test_likelihoods_see_the_fifth_byte_before(spark):
    texts = ["the quick brown fox jumps over the lazy dog"] + ["1abcd1", "2abcd2"] * 20 + ["1abcd1", "1abcd2"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in score_texts(table, F.col("doc_id") > 40).collect()}
    assert found[41] > found[42] + 0.5


def test_likelihoods_where_most_tasks_have_no_runs(spark):
    table = spark.createDataFrame([(1, "aaaa"), (2, "aaaa")], "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(table, F.col("doc_id") == 2).collect()}
    assert found[1].score == pytest.approx(found[2].score) and found[2].n_known == 2


def test_runs_after_a_common_pair_of_bytes_are_dealt_over_many_tasks():
    after_pair = np.frombuffer("".join(f"{chr(k)}e x" for k in range(32, 127)).encode(), np.uint8).reshape(-1, 4).astype(np.uint64)
    runs = after_pair @ (np.uint64(256) ** np.arange(3, -1, -1, dtype=np.uint64))
    assert np.bincount(_run_buckets(runs, 50).astype(int), minlength=50).max() < len(runs) / 5


def test_fingerprints_of_edited_and_next_texts(docs):
    unique = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    texts = sorted((i, t.decode()) for i, t in _texts(docs).items())
    found = {r.doc_id: r for r in compare_with_next(unique).collect()}
    for (doc_id, text), (next_id, after) in zip(texts, texts[1:] + texts[:1]):
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[doc_id].near_next == 1) == (found[doc_id].fingerprint == found[next_id].fingerprint)
    assert found[0].fingerprint == found[20].fingerprint != found[1].fingerprint


def test_next_documents_of_scattered_ids(spark):
    ids = sorted({int(k) for k in np.random.default_rng(8).integers(-(10**12), 10**12, 300)} | {0, 1, 255, 256})
    table = spark.createDataFrame([(k, f"text {k}") for k in ids], "doc_id long, text string")
    found = {r.doc_id: r.edited_sha256 for r in compare_with_next(table).collect()}
    for doc_id, after in zip(ids, ids[1:] + ids[:1]):
        text, following = f"text {doc_id}", f"text {after}"
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert found[doc_id] == hashlib.sha256(edited.encode()).hexdigest()


def _signature(words):
    """The signature of a list of words, made with a dictionary of counts and plain sorting."""
    hashed = lambda seed, *parts: hashed(xxhash.xxh64_intdigest(parts[0], seed), *parts[1:]) if parts else seed
    seen, kmers = Counter(), []
    for place, pair in enumerate(zip(words, words[1:] + [None])):
        kmer = hashed(42, *(w for w in pair if w is not None)) >> 24
        kmers.append((hashed(42, struct.pack("<q", kmer), struct.pack("<i", seen[kmer])) >> 24, place))
        seen[kmer] += 1
    parts = []
    for component in range(32):
        # Hashes have 40 bits here; their order is that of signed numbers.
        smallest = sorted(kmers, key=lambda k: k[0] ^ (component << 35) ^ (1 << 39))[:2]
        in_text_order = sorted(smallest, key=lambda k: k[1])
        parts.append(f"{hashed(42, *(struct.pack('<q', n) for n, _ in in_text_order)) & 0xFFFFFFFF:08x}" if kmers else "-" * 8)
    return "".join(parts)


def test_signatures_match_plain_counting(docs):
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("text")
    for row in with_signature(texts, "text", "signature").collect():
        assert row.signature == _signature(row.text.split())


def test_reordering_short_texts_lowers_their_likeness(spark):
    random = np.random.default_rng(3)
    rows = []
    for _ in range(40):
        quarters = [" ".join(f"w{k}" for k in random.integers(0, 10_000, 8)) for _ in range(4)]
        rows.append((" ".join(quarters), " ".join(quarters[::-1])))
    signed = with_signature(with_signature(spark.createDataFrame(rows, "a string, b string"), "a", "of_a"), "b", "of_b")
    found = [r[0] for r in signed.select(likeness(F.col("of_a"), F.col("of_b"))).collect()]
    assert np.mean(found) < 0.3


def test_licence_phrases_and_notices():
    words = licenses.words_of("x CC-BY. Permission is hereby granted, free of charge, to any person obtaining a copy of this software and its documentation files".encode())
    notices = [licenses.words_of(t.encode()) for _, t in licenses.TEMPLATES]
    spans = licenses._spans(licenses.SuffixAutomaton(notices), [len(n) for n in notices], words)
    assert {licenses.TEMPLATES[n][0] for n, *_ in spans} == {"mit"}
    assert spans[0][1] == 3 and 0.7 < spans[0][3] < 1


@pytest.mark.parametrize("number", range(len(licenses.TEMPLATES)))
def test_every_paragraph_of_a_notice_has_its_label(number):
    label, paragraph = licenses.TEMPLATES[number]
    notices = [licenses.words_of(t.encode()) for _, t in licenses.TEMPLATES]
    words = licenses.words_of(f"int x = 0; // {paragraph.upper()}\nreturn x;".encode())
    spans = licenses._spans(licenses.SuffixAutomaton(notices), [len(n) for n in notices], words)
    assert {licenses.TEMPLATES[n][0] for n, *_ in spans} == {label}


def test_quality_can_depend_on_words_alone(spark):
    random = np.random.default_rng(6)
    rows = [(k, " ".join(f"{'wxyz'[k % 2 :: 2][j % 2]}{'abcdefghij'[j]}" for j in random.integers(0, 10, 40)), k % 2) for k in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    train = table.where("doc_id >= 60").select("doc_id", "quality")
    found = table.where("doc_id < 60").select("quality", quality_score(spark, F.col("text"), fit_quality(table, train)).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in found]) > 0.95


def test_quality_is_learned_with_one_table_of_terms_in_memory(spark):
    table = spark.range(1600).selectExpr("id AS doc_id", "concat('w', id % 7, ' w', id) AS text", "int(id % 2) AS quality")
    tracemalloc.start()
    model = fit_quality(table, table.select("doc_id", "quality"))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(model.labels) == 1600
    assert most < 2.5 * len(model.labels) * model.weights.nbytes


def test_classifiers_learn_made_up_labels(spark):
    random = np.random.default_rng(2)
    rows, labels = [], []
    for k in range(240):
        words = [f"word{j}" for j in random.integers(0, 300, 40)]
        if k % 3 == 0:
            words[int(random.integers(40))] = ["dolt", "dolts"][k % 2]  # an invented insult for this test
        text = " ".join(words)
        rows.append((k, text.upper() + "!!" if k % 4 == 0 else text))
        labels.append((k, int(k % 3 == 0), int(k % 4 != 0)))
    docs = spark.createDataFrame([*rows, (998, None), (999, "")], "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, toxic int, quality int")
    train = marks.where(fold(F.col("doc_id"), 5) != 0)
    found = docs.select(
        "doc_id",
        (toxicity_score(spark, F.col("text"), fit_toxicity(docs, train)) >= 0.5).alias("toxic"),
        quality_score(spark, F.col("text"), fit_quality(docs, train)).alias("quality"),
    ).collect()
    assert np.mean([r.toxic == (r.doc_id % 3 == 0) for r in found if r.doc_id < 240]) > 0.9
    assert np.mean([(r.quality >= 0.5) == (r.doc_id % 4 != 0) for r in found if r.doc_id < 240]) > 0.95
    assert not any(r.toxic for r in found if r.doc_id >= 998)


def test_long_texts_score_alike_in_parts(monkeypatch):
    model = ToxicityModel(3)
    texts = [b" ".join(b"w%d" % (k * k % 97) for k in range(n)) for n in (0, 3, 24, 40, 41, 56, 57, 200, 999)] + [None, b" " * 500]
    whole = model.scores(texts)
    monkeypatch.setattr(toxicity, "GROUP_BYTES", 50)
    monkeypatch.setattr(toxicity, "PART_WINDOWS", 2)
    assert model.scores(texts) == pytest.approx(whole, abs=1e-6)


def test_scores_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "text"), (2, None)], "doc_id long, text string")
    marks = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for fit, score, value in ((fit_toxicity, toxicity_score, 0), (fit_quality, quality_score, 1)):
        for some in (docs, docs.limit(0)):
            assert [r[0] for r in some.select(score(spark, F.col("text"), fit(some, marks))).collect()] == [value] * some.count()


def test_many_phrases_in_one_text(spark):
    docs = spark.createDataFrame([("cc by " * 50_000 + "All rights reserved",), (None,)], "text string")
    found = [r[0] for r in docs.select(licenses.scan(F.col("text"))).collect()]
    places = {label: [p.first_word for p in found[0].phrases if p.label == label] for label in ("cc-by", "reserved")}
    assert places == {"cc-by": list(range(0, 100_000, 2)), "reserved": [100_000]}
    assert (found[1].n_words, found[1].phrases, found[1].spans) == (0, [], [])


def test_network_gradients_match_differences():
    model = ToxicityModel(1)
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    words, windows, _ = read_windows([b"some words of a text " * 9, b"another one"])
    labels = np.arange(len(windows)) % 2
    loss = lambda: -np.log(np.abs(1 - labels - model.forward(model.projected(model.vectors(words)), windows))).mean()
    for name, grad in model.gradients(words, model.vectors(words), windows, labels).items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        model.p[name][at] += 1e-4
        up = loss()
        model.p[name][at] -= 2e-4
        assert (up - loss()) / 2e-4 == pytest.approx(grad[at], rel=1e-2)
        model.p[name][at] += 1e-4

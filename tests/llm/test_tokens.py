"""Encoding, decoding and packing against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geoenrich.llm import bpe, packing


def _file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def test_tree_encoding_equals_the_library_and_round_trips():
    ranks = bpe.read_ranks(_file("byte_bpe_50k.tiktoken"))
    codec = bpe.Codec(ranks)
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(3)
    texts = ["", " ", "a" * 9000, "x  y\n \tz" * 3000, "a\u2003b \u3000c \u00a0 d\x1c e " * 900, "=-" * 9000]
    for alphabet in ("ab", "a b\n\t  ", "the'sré 12 ", "thing ", "aeioù日本語 "):
        texts += ["".join(pick.choice(alphabet) for _ in range(n)) for n in (1, 40, 300, 20_000)]
    for text in texts:
        ids = codec.encode(text)
        assert ids == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()
        for cut in (1, len(text) // 3, len(text) - 1):
            if 0 < cut < len(text):
                assert codec.join(codec.encode(text[:cut]), codec.encode(text[cut:])) == ids


def test_plans_place_every_piece_once_and_nearly_fill_sequences():
    pick = np.random.default_rng(0)
    for lengths in (pick.integers(1, 101, 5000), np.full(7, 100), np.array([70, 30, 30, 40, 60]), np.ones(5, int)):
        counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
        places = packing.plan(counts, 100)
        filled = np.zeros(int((places[:, 3] + places[:, 2]).max()), int)
        for length, _, n, sequence, offset in places[np.argsort(places[:, 4], kind="stable")]:
            assert (filled[sequence : sequence + n] == offset).all()
            filled[sequence : sequence + n] += length
        assert filled.max() <= 100 and filled.sum() == lengths.sum()
        assert len(filled) <= 1.03 * lengths.sum() / 100 + 1


def test_packed_pieces_hold_the_tokenizer_ids(spark):
    library = Tokenizer.from_str(_file("byte_bpe_50k.json").decode())
    texts = {1: "Some words, and more.", 2: None, 3: "", 4: "one two three " * 40, 5: "Some words, and more."}
    texts |= {6: "one text<|endoftext|>another", 7: "<|endoftext|><|endoftext|> a <|endoftext|>\n" * 9}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("piece", F.lit("clash"))
    pieces = packing.token_pieces(docs, _file("byte_bpe_50k.tiktoken"), packing.added_tokens(_file("byte_bpe_50k.json")), 50)
    rows = packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("crc")), 50).collect()
    for doc_id, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert sum(r.length for r in own) == len(ids) and all(r.length == 50 for r in own[1:])
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.crc for r in own)
    assert packing.pack(pieces.limit(0).select("doc_id", "length"), 50).count() == 0

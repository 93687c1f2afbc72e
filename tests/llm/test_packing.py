"""Packing and word-wise encoding. All texts and lengths are made up for the tests."""

import math
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from larder.llm import packing

ODD_TEXTS = [None, "", " \n", "One, two; THREE!", "don't (stop)... it's", "<|endoftext|> a<|endoftext|>b", "é é ΑΣ. İx",
             "中文字" * 3000, "x" * 5000, "a" + " " * 20_000 + "b", "tab\tand\x1cfile　wide", "same, same, same,",
             "Same SAME, <|ENDOFTEXT|> ÉTÉ Été. <|EndOfText|>x"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        return f.read()


def test_pieces_equal_the_library(spark, model):
    library = Tokenizer.from_buffer(model)
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, id int, piece string")
    found = {}
    for row in packing.token_pieces(docs, model, longest=1000, keep_ids=True).collect():
        found.setdefault(row.doc_id, []).append(row)
    for i, text in enumerate(ODD_TEXTS):
        want = library.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(found[i], key=lambda r: r.piece)
        assert [x for p in pieces for x in p.ids] == want, text[:40]
        assert [(p.piece, p.start, p.length) for p in pieces] == [
            (k, 1000 * k, min(1000, len(want) - 1000 * k)) for k in range(math.ceil(len(want) / 1000))]
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) for p in pieces)


def check_places(rows, capacity):
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(bins)


@pytest.mark.parametrize("rows_per_group", [200, 10**6])
def test_places_have_no_gaps_and_few_sequences(spark, monkeypatch, rows_per_group):
    monkeypatch.setattr(packing, "_ROWS_PER_GROUP", rows_per_group)
    rng = random.Random(3)
    lengths = [rng.choice([1, 7, 64, rng.randint(1, 64), rng.randint(1, 30)]) for _ in range(3000)]
    items = spark.createDataFrame([(n, "same", 1) for n in lengths], "length int, bin string, offset int").drop("offset")
    rows = packing.pack(items, capacity=64).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    assert check_places(rows, 64) <= math.ceil(sum(lengths) / 64) + 2


def test_items_that_never_fit_together(spark, monkeypatch):
    monkeypatch.setattr(packing, "_ROWS_PER_GROUP", 50)
    rows = packing.pack(spark.range(500).selectExpr("id", "40 AS length"), capacity=64).collect()
    assert check_places(rows, 64) == 500


def test_no_items_and_bad_lengths(spark):
    assert packing.pack(spark.range(0).selectExpr("id", "id AS length")).count() == 0
    with pytest.raises(ValueError):
        packing.pack(spark.range(1).selectExpr("0 AS length"))


def test_sequences_hold_the_ids(spark):
    items = spark.createDataFrame([(1, [1, 2, 3], 3), (2, [4], 1), (3, [5, 6, 7], 3)], "doc_id long, ids array<int>, length int")
    found = sorted(sorted(r.ids) for r in packing.sequences(packing.pack(items, capacity=4)).collect())
    assert found in ([[1, 2, 3, 4], [5, 6, 7]], [[1, 2, 3], [4, 5, 6, 7]])

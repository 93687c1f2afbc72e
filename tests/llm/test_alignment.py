"""Token alignment against a plain comparison of byte ranges. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from larder.llm import alignment

ODD_TEXTS = [None, "", " ", "\n", "\n\n", "one", " one", "one two, three.", "a\nb", "a\n\nb", "a\n\n\nb  c", "a \n b\t", "tab\tand\x1c file",
             "mark▁ed", "don't, it's", "<|endoftext|> <s> <0x41> </s>", "中文字" * 500, "é中 ² ².", "end.\n", " \x1f x",
             "wide　space", "\x00null\x00", "ab" * 3000, "x" + " " * 5000 + "y", "one two, three.", "one two, three.", "A.B,C!\n(d)"]


def models():
    folder = os.environ["TOKENIZER_DIR"]
    return [open(os.path.join(folder, f), "rb").read() for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_measures(texts):
    byte_model, piece_model = models()
    a_lib, b_lib = Tokenizer.from_buffer(byte_model), sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    a_lib.encode_special_tokens = True
    symbols = alignment._byte_symbols()
    everything, counts = [], Counter()
    for text in texts:
        a = a_lib.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_lib.encode(text) if text else []
        parts_a = [bytes(symbols[c] for c in a_lib.id_to_token(i)) for i in a]
        parts_b = [bytes([int(b_lib.id_to_piece(i)[3:5], 16)]) if b_lib.is_byte(i)
                   else b_lib.id_to_piece(i).replace("▁", " ").encode() for i in b]
        raw = (" " + (text or "")).encode()
        if not text or b"".join(parts_a) != raw or b"".join(parts_b) != raw:
            everything.append(None)
            continue
        ends_a = running(parts_a)
        ends_b = running(parts_b)
        both = sorted(set(ends_a) & set(ends_b))
        groups, links, i, j = [], [], 0, 0
        for end in both:
            i2, j2 = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[i:i2])) + "|" + ",".join(map(str, b[j:j2])))
            links += [(a[x], b[y]) for x in range(i, i2) for y in range(j, j2)
                      if max(ends_a[x] - len(parts_a[x]), ends_b[y] - len(parts_b[y])) < min(ends_a[x], ends_b[y])]
            i, j = i2, j2
        counts.update(set(links))
        everything.append((len(a), len(b), groups, links))
    highest = {}
    for (x, _), n in counts.items():
        highest[x] = max(n, highest.get(x, 0))
    return [(0, 0, 0, 0, 0, 0, "") if e is None else
            (e[0], e[1], len(e[2]), len(e[3]), sum(counts[p] == highest[p[0]] for p in e[3]), sum(counts[p] for p in e[3]),
             hashlib.sha256(";".join(e[2]).encode()).hexdigest()) for e in everything]


def running(parts):
    ends, at = [], 0
    for p in parts:
        at += len(p)
        ends.append(at)
    return ends


@pytest.mark.parametrize("shared_pairs", [50, 10**6])
def test_measures_equal_plain_comparison(spark, monkeypatch, shared_pairs):
    monkeypatch.setattr(alignment, "_SHARED_PAIRS", shared_pairs)
    rng = random.Random(5)
    texts = ODD_TEXTS + ["".join(rng.choice(["word", "ing", " ", " ", "\n", ",", ". ", "7", "é", "'s"]) for _ in range(60))
                         for _ in range(60)]
    docs = spark.createDataFrame([(i, t, b"k", 1) for i, t in enumerate(texts)], "doc_id long, text string, key binary, copies int")
    found = {r[0]: tuple(r)[1:] for r in alignment.alignment_measures(docs, *models()).collect()}
    for i, want in enumerate(plain_measures(texts)):
        assert found[i] == want, repr((texts[i] or "")[:60])


def test_nothing_to_align(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert {tuple(r)[1:] for r in alignment.alignment_measures(docs, *models()).collect()} == {(0, 0, 0, 0, 0, 0, "")}
    assert alignment.alignment_measures(docs.filter("false"), *models()).count() == 0

"""The corpus operators against brute force, the public library, round trips and held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from larder.llm import attribution, balltree, fertility, language, mixing, passages, pieces, simhash, toxicity
from larder.llm import transcripts
from larder.llm.components import connected_components
from larder.llm.suffixsort import SubstringHash, same_bytes, sort_suffixes
from larder.llm.words import held_out

SCHEMA = "doc_id long, text string, lang string, source string, id string, _id long, value string"


def made_up_words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "tu", "re"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    """Nulls, empty and blank texts, ties, copies, a long text and one without spaces."""
    rng = random.Random(4)
    shared = made_up_words(rng, 40)
    texts = [None, "", " \n\t", "one", "é▁ 中文\x00 x", shared, shared, shared + " end", "start " + shared,
             "a" * 3000, "ab" * 200 + shared, made_up_words(rng, 20_000)]
    return texts + [made_up_words(rng, rng.randint(30, 120)) for _ in range(20)]


@pytest.fixture(scope="module")
def odd_docs(spark, odd_texts):
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "b", "a", "c"][i % 4], "x", 1, "y") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none_docs(odd_docs):
    return odd_docs.filter("false")


@pytest.fixture(scope="module")
def model():
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (102, 101), (5, 5), (None, 3)]
    roots = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert roots == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_by_hand():
    words = "one Two two three four".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.simhash("one Two  two\nthree four") % 2**64 == want
    assert simhash.simhash(None) == simhash.simhash(" ") == 0


@pytest.mark.parametrize("dense", [0, 2000])
def test_close_fingerprints_are_connected(spark, dense):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = set(centres)
    for c in centres[:3]:
        prints |= {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for _ in range(25)}
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    links = simhash.close_links(spark.createDataFrame([(p,) for p in signed], "fp long"), 3, dense)
    got = dict(connected_components(links).collect())
    group = {p: p for p in signed}
    for _ in signed:
        for a in signed:
            for b in signed:
                if ((a ^ b) % 2**64).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
        if all(got.get(p, p) == g for p, g in group.items()):
            break
    assert {p: got.get(p, p) for p in signed} == group


def test_near_duplicate_groups(odd_docs, none_docs):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd_docs).collect()}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[5] == groups[6] == 5 and len(groups) == odd_docs.count()
    kept = simhash.keep_one_per_group(odd_docs.unionByName(odd_docs))
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))
    assert simhash.near_duplicates(none_docs).count() == 0


def test_suffix_order():
    rng = np.random.default_rng(2)
    data = rng.integers(97, 99, 900, dtype=np.uint8)
    data[500:800] = data[:300]
    suffixes = rng.permutation(850)
    order, same = sort_suffixes(SubstringHash(data), suffixes, 50)
    got = [data[i:i + 50].tobytes() for i in suffixes[order]]
    assert got == sorted(got) and same.tolist() == [False] + [a == b for a, b in zip(got, got[1:])]


def test_passages_match_brute_force(odd_docs, odd_texts, none_docs):
    raw = [(t or "").encode() for t in odd_texts]
    first: dict[bytes, int] = {}
    want = {}
    for i, text in enumerate(raw):
        gone = bytearray(len(text))
        for p in range(len(text) - 49):
            if first.setdefault(text[p:p + 50], i) < i:
                gone[p:p + 50] = b"\1" * 50
        runs = sum(1 for p in range(len(text)) if gone[p] and not (p and gone[p - 1]))
        kept = bytes(c for c, g in zip(text, gone) if not g)
        want[i] = (len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in passages.repeated_passages(odd_docs).collect()} == want
    assert want[6][1] == len(raw[6]) > 0
    cut = {r.doc_id: r.text for r in passages.remove_repeated_passages(odd_docs).collect()}
    assert cut[0] is None and cut[5] == odd_texts[5] and cut[6] == "" and cut[7] in " end"
    assert passages.repeated_passages(none_docs).count() == 0


def test_rows_with_one_id_do_not_remove_from_each_other(spark):
    text = made_up_words(random.Random(8), 60)
    docs = spark.createDataFrame([(1, text), (1, text), (1, "new " + text), (2, text), (None, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in passages.repeated_passages(docs).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (1, 0), (2, len(text))]


def test_source_targets_by_hand(spark):
    sizes = spark.createDataFrame([("=a", 100), ("=b", 1000), ("=c", 1000), ("~", 100)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 1.5, 2).collect()}
    # 3300 words; a and the last are full at 200, b is full at 2000, so c takes the other 900.
    assert got == pytest.approx({"=a": 200, "=b": 1933 + 1 / 3, "=c": 966 + 2 / 3, "~": 200})


def test_mix_follows_targets(spark, odd_docs, none_docs):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, "w " * rng.randint(1, 20), rng.choice("aabc")) for i in range(3000)],
                                 "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs).join(docs, "doc_id").collect()
    taken, targets = Counter(), {}
    for r in plan:
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    assert all(abs(taken[s] - targets[s]) <= 20 for s in targets)
    assert sorted(mixing.plan_mix(docs).collect()) == sorted(mixing.plan_mix(docs.repartition(5)).collect())
    mixed = mixing.mix(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert mixed.count() == mixing.plan_mix(odd_docs).agg(F.sum("copies")).first()[0]
    assert mixing.plan_mix(none_docs).count() == 0


def test_mix_serves_like_plain_queues(spark):
    """Few and long documents: every source ends as near its target as whole documents allow."""
    rng = random.Random(11)
    rows = [(i, "w " * rng.choice([1, 7, 30, 400]), rng.choice("aabbbcd")) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    turns = dict(docs.select("doc_id", F.shiftrightunsigned(F.xxhash64(F.lit(17), "doc_id"), 2)).collect())
    plan = {r.doc_id: r for r in mixing.plan_mix(docs).collect()}
    for source in "abcd":
        queue = sorted((i for i, _, s in rows if s == source), key=turns.get)
        served, taken = 0, Counter()
        for i in queue * 2:
            size, target = plan[i].size, plan[i].target
            if abs(served + size - target) <= abs(served - target):
                taken[i] += size
            served += size
        assert {i: plan[i].taken for i in queue} == {i: taken[i] for i in queue}
        assert abs(sum(taken.values()) - plan[queue[0]].target) <= max(plan[i].size for i in queue) / 2
    finishes = [r.finish for r in mixing.plan_mix(docs).collect() if r.finish is not None]
    assert finishes == sorted(finishes)


def test_pieces_equal_the_library(spark, odd_docs, odd_texts, none_docs, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = {}
    for i, text in enumerate(odd_texts):
        ids = library.encode(text or "")
        want[i] = (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
    assert {r[0]: tuple(r)[1:] for r in pieces.encoding_digests(odd_docs, model).collect()} == want
    encoded = pieces.encode_documents(odd_docs, model)
    assert {r.doc_id: len(r.ids) for r in encoded.collect()} == {i: w[0] for i, w in want.items()}
    decoded = {r.doc_id: r.text for r in pieces.decode_documents(encoded, model).collect()}
    assert {i: digest(t) for i, t in decoded.items()} == {i: w[2] for i, w in want.items()}
    assert pieces.encode_documents(none_docs, model).count() == 0


def test_quality_counts_by_hand(spark, model):
    text = "a b c\na b c\nx #é\n\n  \na b c"
    row = fertility.measure(spark.createDataFrame([(1, text, "en")], "doc_id long, text string, lang string"), model).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (11, 12, 1, 2, 9)


def test_unlike_prose_is_rejected(spark, odd_docs, none_docs, model):
    rng = random.Random(5)
    rows = [(i, made_up_words(rng, 200), "en") for i in range(150)]
    rows += [(i, " ".join("".join(rng.choice("qxzjkvw0#9%") for _ in range(5)) for _ in range(200)), "en") for i in range(150, 155)]
    verdicts = fertility.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), model)
    kept = {r.doc_id for r in verdicts.filter("kept").collect()}
    assert len(kept & set(range(150))) >= 147 and not kept & set(range(150, 155))
    judged = {r.doc_id: r for r in fertility.quality_verdicts(odd_docs, model).collect()}
    assert len(judged) == odd_docs.count() and judged[0].base_failed and not judged[0].kept
    assert fertility.keep_fitting(odd_docs, model).columns == odd_docs.columns
    assert fertility.quality_verdicts(none_docs, model).count() == 0


def test_keyword_lists_are_rejected(spark, model):
    """Long common words make up for no lack of variety."""
    rng = random.Random(7)
    rows = [(i, made_up_words(rng, 300), "en") for i in range(150)]
    keywords = ["information", "government", "development", "international", "management", "university",
                "available", "community", "department", "environment", "performance", "technology"]
    rows += [(i, " ".join(rng.choice(keywords) for _ in range(300)), "en") for i in range(150, 155)]
    verdicts = fertility.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), model)
    judged = {r.doc_id: r for r in verdicts.collect()}
    assert not any(judged[i].base_failed or judged[i].kept for i in range(150, 155))
    assert sum(judged[i].kept for i in range(150)) >= 147


def test_texts_stay_whatever_their_id(spark, model):
    """Different texts without an id, or with the same one, pass every filter."""
    rng = random.Random(9)
    texts = [made_up_words(rng, 200) for _ in range(6)]
    rows = [(None if i < 3 else 1, t, "en", "a") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for stage in (lambda d: fertility.keep_fitting(d, model), simhash.keep_one_per_group,
                  lambda d: mixing.mix(d, budget_share=2.0)):
        assert {r.text for r in stage(docs).collect()} == set(texts)


def test_texts_alone_in_their_class_are_judged(spark, model):
    """The only long text and the only text of a language are measured against the others."""
    rng = random.Random(8)
    noise = lambda n: " ".join("".join(rng.choice("qxzjkvw0#9%") for _ in range(5)) for _ in range(n))
    rows = [(i, made_up_words(rng, rng.choice([100, 200, 400])), "en") for i in range(150)]
    rows += [(150, noise(5000), "en"), (151, noise(200), "fi"), (152, made_up_words(rng, 3000), "en"),
             (153, made_up_words(rng, 200), "sv")]
    verdicts = fertility.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), model)
    judged = {r.doc_id: r for r in verdicts.filter("doc_id >= 150").collect()}
    assert not any(r.base_failed for r in judged.values())
    assert [judged[i].kept for i in range(150, 154)] == [False, False, True, True]


def test_language_scores(odd_docs, odd_texts, none_docs):
    tokens = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t in enumerate(odd_texts)}
    out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in tokens}
    counts = Counter(w for i, t in tokens.items() if not out[i] for w in t)
    total = sum(counts.values())
    rows = {r.doc_id: r for r in language.score_texts(odd_docs, held_out(F.col("doc_id"), 5)).collect()}
    assert rows.keys() == tokens.keys()
    for i, t in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in t)
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out[i], len(t), sum(w in counts for w in t), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert language.score_texts(none_docs, held_out(F.col("doc_id"), 5)).count() == 0


def test_rare_contexts_count_in_a_large_corpus(spark):
    """Words met four times among 500,000 tokens still tell which word follows."""
    chain = lambda step: " ".join(f"left{i} right{(i + step) % 500}" for i in range(0, 500, 2))
    pairs = " x ".join(f"left{i} right{i}" for i in range(500))
    rows = [(i, "x y z " * 1000) for i in range(170)] + [(i, pairs) for i in range(200, 204)]
    rows += [(1000, chain(0)), (1001, chain(2))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r.doc_id: r.score for r in language.score_texts(docs, F.col("doc_id") >= 1000).collect()}
    assert score[1000] > score[1001] + 100


def test_frequent_words_are_spread_over_groups():
    """A word that follows many others, or itself many times, fills no group of its own."""
    texts = [" ".join(f"rare{i} the" for i in range(4000)).encode(), b"the " * 50_000]
    hashes, word, lengths = language._tokens(texts)
    sent = list(language._Lot(word, lengths, np.zeros(2, np.int8)).by_group(hashes, 8))
    sizes = [len(keys) for _, keys, _ in sent]
    assert len(sizes) == 8 and max(sizes) < 2 * min(sizes)
    assert sum(sizes) < 12_100 and max(counts.max() for *_, counts in sent) == 54_000


def test_weights_prefer_the_estimate_that_fits():
    cell = lambda word, pair: (3 * language._CELLS + word) * language._CELLS + pair
    weights = language.learn_weights(np.array([cell(80, 120), cell(80, 0)]), np.array([9000.0, 1000.0]))
    assert weights[3].argmax() == 2 and weights.sum(axis=1) == pytest.approx(1)


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-9, 9, (700, 6)).astype(float)
    vectors[100:300] = vectors[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1.0])], "id long, vector array<double>")
    found = balltree.top_by_product(rows, rows.filter("id % 20 = 0"), 20, shard_rows=200, query_rows=10)
    want = []
    for q in range(0, 700, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:20]
        want += [(q, n + 1, i, int(scores[i])) for n, i in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == want
    assert balltree.top_by_product(rows.filter("false"), rows, 20).count() == 0
    odd = spark.createDataFrame([(None,), ([1.0, None],), ([float("nan")],), ([float("inf")],), ([1.0],)], "v array<double>")
    assert [r[0] for r in odd.select(balltree.usable(F.col("v"))).collect()] == [False] * 4 + [True]


def test_queries_with_one_id_are_answered_once(spark):
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [5.0, 1.0]), (2, [1.0, 7.0])]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    found = balltree.top_by_product(vectors, vectors.filter("id = 0"), 20).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 2, 7), (0, 2, 1, 1)]


def test_toxicity_on_held_out_texts(spark, odd_docs, none_docs):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        words = made_up_words(rng, 60).split()
        if i % 5 == 0:  # made-up insults
            for _ in range(4):
                words[rng.randrange(60)] = rng.choice(["stupid", "grumbol" + rng.choice(["a", "en", "ix"])])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = toxicity.toxicity_scores(docs.drop("toxic"), docs.filter("doc_id < 400").select("doc_id", "toxic"), trees=5)
    held = {r.doc_id: r.score for r in scores.filter("doc_id >= 400").collect()}
    right = sum((s >= 0.7) == (i % 5 == 0) for i, s in held.items())
    assert right >= 190 and all(0 <= s <= 1 for s in held.values())
    nothing = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in toxicity.toxicity_scores(odd_docs, nothing).collect()} == {0.0}


def test_token_counts_add_up(odd_docs, odd_texts, none_docs):
    ranks = attribution.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoder = attribution.SpanEncoder(ranks)
    sums: Counter = Counter()
    for r in attribution.section_token_counts(odd_docs, ranks).collect():
        sums[r.doc_id] += r.n_tokens
    assert sums == Counter({i: len(encoder.encoding.encode_ordinary(t)) for i, t in enumerate(odd_texts) if t})
    # The second token has two bytes in the first section and one in the second; the third is split evenly.
    assert attribution.allot(np.array([2, 5, 7]), np.array([4, 6, 9])).tolist() == [2, 1, 0]
    assert attribution.section_token_counts(none_docs, ranks).count() == 0


def test_long_blanks_give_the_tokens_of_the_whole_text(monkeypatch):
    encoder = attribution.SpanEncoder(attribution.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    assert encoder.ends("a" + " " * 1_500_000 + "b" + "\n" * 1_200_000)[-1] == 2_700_002
    monkeypatch.setattr(attribution, "_LONG_BLANK", re.compile(r"[^\S\x1c-\x1f]{3,}"))
    rng = random.Random(12)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b1", "!", "'s", " ", "  ", "\n", "\t", "\u3000", "\x1c", "\x85"]) for _ in range(25))
        whole = encoder.sizes[encoder.encoding.encode_ordinary(text)].cumsum()
        assert encoder.ends(text).tolist() == whole.tolist()


def test_texts_that_are_not_utf8_are_read_with_replacement_marks(spark, model):
    """Bytes corrupted on purpose for the test."""
    broken = spark.range(1).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"),
                                   F.expr("cast(X'616263FF2064C3' as string)").alias("text"))
    mended = broken.withColumn("text", F.lit("abc\ufffd d\ufffd"))
    ranks = attribution.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for job in (simhash.fingerprints, passages.repeated_passages, lambda d: pieces.encoding_digests(d, model),
                lambda d: fertility.measure(d, model), lambda d: attribution.section_token_counts(d, ranks),
                lambda d: toxicity.text_features(d, [b"abc"]), lambda d: language.score_texts(d, F.lit(False))):
        assert job(broken).collect() == job(mended).collect()


def test_roles_are_recovered(spark):
    """Chat turns made up for the test; one mark is missing."""
    state = {s: i for i, s in enumerate(transcripts.STATES)}
    text = "User: how are you?\nAssistant: fine, thanks\nand you\nUser: good"
    states = [state["user", True], state["assistant", True], state["assistant", False], state["user", True]]
    counts = transcripts.learn_roles(spark.createDataFrame([(text, states)] * 30 + [(None, None)], "text string, states array<int>"))
    chats = spark.createDataFrame([(1, "Human: hi there?\nAI: hello\nsecond line"), (2, None), (3, " ")], "conv_id long, text string")
    got = {r.conv_id: r for r in transcripts.format_transcripts(chats, counts).collect()}
    assert got[1].rendered == "<|user|>\nhi there?\n<|assistant|>\nhello\nsecond line\n"
    assert got[1].roles == "user,assistant" and got[2].n_turns == got[3].n_turns == 0 and got[2].rendered == ""


def test_frequent_values_match_a_plain_count():
    rng = np.random.default_rng(0)
    for size in (0, 1, 11, 12, 13, 2000):
        values = rng.integers(0, 60, size).astype(np.uint64)
        for often in (1, 2, 12):
            expected = sorted(v for v, n in Counter(values.tolist()).items() if n >= often)
            assert passages._frequent(values.copy(), often).tolist() == expected


def test_bytes_are_compared_whole_in_small_lots(monkeypatch):
    monkeypatch.setattr("larder.llm.suffixsort._COMPARED", 16)
    rng = np.random.default_rng(1)
    data = rng.integers(0, 2, 400).astype(np.uint8)
    a, b, size = rng.integers(0, 300, 500), rng.integers(0, 300, 500), rng.integers(1, 60, 500)
    size[::2] = rng.integers(1, 5, 250)
    expected = [bytes(data[i:i + n]) == bytes(data[j:j + n]) for i, j, n in zip(a, b, size)]
    assert same_bytes(data, a, b, size).tolist() == expected and any(expected)

"""Toxicity scores from gradient-boosted trees over a few dense features.

Features are densities, not words: hits of a lexicon, hits close to a
second-person pronoun, hits that appear only once disguised letters are
undone, capitals and exclamation. The lexicon is a list of common insults
extended with word stems that the labelled texts use in toxic contexts only.
An isotonic curve turns the trees' output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, functions as F

from larder.llm.words import stored, to_bytes, valid_text

# Common insults in English, French, German and Spanish.
INSULTS = ("idiot", "moron", "stupid", "loser", "pathetic", "worthless", "disgusting", "scum", "trash", "clown",
           "imbecile", "dumb", "crétin", "débile", "connard", "abruti", "dummkopf", "trottel", "arschloch",
           "imbécil", "estúpido", "idiota", "gilipollas", "basura")
# Words that address the reader, in the same languages.
SECOND_PERSON = frozenset(w.encode() for w in (
    "you", "your", "yours", "you're", "youre", "yourself", "u", "ur", "tu", "toi", "te", "vous", "ton", "votre",
    "du", "dich", "dir", "dein", "ihr", "euch", "tú", "ti", "usted", "ustedes", "vosotros"))
FEATURES = ("hits", "distinct_hits", "addressed_hits", "disguised_hits", "second_person", "capitals", "exclamation",
            "punctuation", "log_words")
_STEMS = (4, 5)
_NEAR = 4

# Everything but letters and bytes of other alphabets becomes a space; A-Z becomes lower case.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 or b == 39 else 32 for b in range(256))
# Digits and signs often written for a letter.
_UNDISGUISE = bytes.maketrans(b"013457@$!", b"oieastasi")
_FILLERS = b"*._-"


def _stems(word: bytes) -> list[bytes]:
    """The word and its beginnings, which stand for all words that begin so."""
    text = word.decode("utf-8", "ignore")
    return [word] + [text[:n].encode() + b"~" for n in _STEMS if len(text) >= n]


def learn_lexicon(rows: Iterator[tuple[str | None, int]], evidence: float = 12.0, lift: float = 5.0) -> list[bytes]:
    """Words and stems typical of toxic texts.

    Counts the distinct words that precede a stem, so that copies of a text
    count once. A stem is taken if its share of the contexts in toxic texts is
    ``lift`` times that in others, with a log likelihood ratio of ``evidence``.
    """
    number: dict[bytes, int] = {}
    seen: tuple[list, list] = ([], [])
    for text, toxic in rows:
        words = to_bytes(text).translate(_PLAIN).split()
        before = [0, *[number.setdefault(w, len(number)) for w in words]][:-1]
        pairs = {(number.setdefault(s, len(number)) << 32) | b for w, b in zip(words, before) for s in _stems(w)}
        seen[int(toxic)].append(np.fromiter(pairs, np.int64, len(pairs)))
    counts = [np.bincount(np.unique(np.concatenate(s)) >> 32, minlength=len(number)) if s
              else np.zeros(len(number), int) for s in seen]
    clean, toxic = (c.astype(float) for c in counts)
    if not toxic.sum() or not clean.sum():
        return []
    total = toxic + clean
    share = toxic.sum() / total.sum()
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = (np.where(toxic > 0, toxic * np.log(toxic / (share * total)), 0)
                 + np.where(clean > 0, clean * np.log(clean / ((1 - share) * total)), 0))
    chosen = (ratio >= evidence) & (toxic / toxic.sum() >= lift * clean / clean.sum())
    return [w for w, i in number.items() if chosen[i]]


def _features(text: str | None, lexicon: frozenset[bytes], known: dict[bytes, bool]) -> tuple:
    raw = to_bytes(text)
    words = raw.translate(_PLAIN).split()
    if len(known) > 300_000:
        known.clear()
    for w in set(words).difference(known):
        known[w] = any(s in lexicon for s in _stems(w))
    hits = [i for i, w in enumerate(words) if known[w]]
    you = [i for i, w in enumerate(words) if w in SECOND_PERSON]
    addressed = 0
    if hits and you:
        at = np.searchsorted(you, hits)
        padded = np.array([-_NEAR * 9, *you, len(words) + _NEAR * 9])
        addressed = int((np.minimum(hits - padded[at], padded[at + 1] - hits) <= _NEAR).sum())
    undone = raw.translate(_UNDISGUISE, _FILLERS)
    disguised = 0
    if undone != raw:
        disguised = max(0, sum(w in lexicon for w in undone.translate(_PLAIN).split()) - sum(words[i] in lexicon for i in hits))
    n, size = max(1, len(words)), max(1, len(raw))
    capitals = size - len(raw.translate(None, bytes(range(65, 91)))) if raw else 0
    marks = raw.count(b"!") + raw.count(b"?")
    punctuation = len(raw) - len(raw.translate(None, b",.;:!?-'\"()"))
    return (100 * len(hits) / n, float(len({words[i] for i in hits})), 100 * addressed / n, 100 * disguised / n,
            100 * len(you) / n, capitals / size, 100 * marks / size, punctuation / size, float(np.log1p(len(words))))


def text_features(docs: DataFrame, lexicon: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, features) for every row; a null or empty text has all features 0."""
    terms = frozenset(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, bool] = {}
        for batch in batches:
            rows = [_features(t.as_py(), terms, known) for t in batch.column(1)]
            columns = np.array(rows, float).reshape(len(rows), len(FEATURES)).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["id", *FEATURES])

    slim = docs.select(F.col(id_col).alias("id"), valid_text(F.col(text_col)).alias("text"))
    id_type = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(run, f"id {id_type}, " + ", ".join(f"{f} double" for f in FEATURES))


def _lexicon_of(sample: DataFrame) -> list[bytes]:
    """Learn the lexicon from (text, toxic) rows in one task; the sample's size is bounded."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((t.as_py(), y.as_py()) for batch in batches for t, y in zip(*batch.columns))
        yield pa.RecordBatch.from_arrays([pa.array(learn_lexicon(rows), pa.binary())], ["term"])

    return [bytes(r.term) for r in sample.repartition(1).mapInArrow(run, "term binary").collect()]


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", sample_rows: int = 12_000, trees: int = 20, depth: int = 3) -> DataFrame:
    """Probability of toxicity (id, score) for every row of ``docs``.

    ``labels`` holds the rows to learn from; those with a null label, or
    without a text, are left out. The classifier is fitted on at most
    ``sample_rows`` of them, chosen by a hash of the id; a quarter of these
    fits the calibration curve. An id with both labels counts as toxic. Without labels of both kinds nothing can be
    learned and every score is 0. Empty and null texts are scored like others.
    """
    turn = F.xxhash64(F.col(id_col), F.lit(3))
    chosen = (labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
                    .select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label"), turn.alias("turn"))
                    .groupBy("_id", "turn").agg(F.max("label").alias("label")).orderBy("turn").limit(sample_rows))
    chosen = stored(chosen, "labelled")
    slim = docs.select(F.col(id_col).alias("id"), valid_text(F.col(text_col)).alias("text"))
    texts = slim.join(F.broadcast(chosen), F.col("id") == F.col("_id")).select("text", F.col("label").cast("int"))
    lexicon = sorted({s.encode() for s in INSULTS} | set(_lexicon_of(texts)))
    rows = stored(text_features(docs, lexicon, id_col, text_col), "features")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    learn = stored(vectors.join(F.broadcast(chosen), F.col("id") == F.col("_id"))
                   .select("features", "label", (F.pmod("turn", F.lit(4)) == 0).alias("calibrates")).coalesce(4), "learn")
    kinds = {(r.calibrates, r.label) for r in learn.select("calibrates", "label").distinct().collect()}
    if not {(False, 0.0), (False, 1.0)} <= kinds:
        return rows.select(F.col("id").alias(id_col), F.lit(0.0).alias("score"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=7).fit(learn.filter("not calibrates"))

    def raw_score(df: DataFrame) -> DataFrame:
        return model.transform(df).withColumn("raw", vector_to_array("probability")[1])

    if not {(True, 0.0), (True, 1.0)} <= kinds:
        return raw_score(vectors).select(F.col("id").alias(id_col), F.col("raw").alias("score"))
    curve = IsotonicRegression(featuresCol="raw", labelCol="label").fit(
        raw_score(learn.filter("calibrates")).select("raw", "label"))
    scored = curve.transform(raw_score(vectors).select("id", "raw"))
    return scored.select(F.col("id").alias(id_col), F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))

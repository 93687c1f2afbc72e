"""Quality rules built on how well a public tokeniser's vocabulary fits a text.

Ordinary prose of a language needs a typical number of characters per token
and spreads over its tokens in a typical way. Text that a vocabulary splits
into many small pieces, spells out byte by byte, or covers with the same few
tokens again and again is seldom prose. Each language has its own bands
around its median, taken from all its documents.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from larder.llm.pieces import SPACE, PieceCodec
from larder.llm.words import row_key, stored, tidy, to_bytes, valid_text

_WHITE = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_NOT_SYMBOLS = bytes(set(range(256)) - set(_SYMBOLS))
# A task forgets words that a whole generation of this many words, or bytes of words, did not hold.
_GENERATION = 250_000
_GENERATION_BYTES = 10_000_000
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MEASURES = ("chars_per_token", "byte_share", "token_entropy")


class _Words:
    """Token ids of the words met so far, as flat arrays that numpy can gather."""

    def __init__(self, codec: PieceCodec, older: _Words | None = None):
        self.codec, self.older = codec, older
        self.number: dict[bytes, int] = {}
        self.held = 0
        self.tokens, self.ends = array("i"), array("q", [0])

    def numbers(self, words: list[bytes]) -> np.ndarray:
        for w in set(words).difference(self.number):
            self.tokens.extend(self._ids(w))
            self.ends.append(len(self.tokens))
            self.number[w] = len(self.number)
            self.held += len(w)
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))

    def _ids(self, word: bytes) -> list[int] | array:
        at = self.older.number.get(word) if self.older else None
        if at is None:
            return self.codec.encode_chunk(SPACE + word.decode("utf-8", "surrogatepass"))
        return self.older.tokens[self.older.ends[at]:self.older.ends[at + 1]]

    def tokens_of(self, numbers: np.ndarray) -> np.ndarray:
        """Token ids of a sequence of words, in order."""
        ends = np.frombuffer(self.ends, np.int64)
        first, size = ends[numbers], ends[numbers + 1] - ends[numbers]
        shift = np.cumsum(size) - size
        return np.frombuffer(self.tokens, np.int32)[np.repeat(first - shift, size) + np.arange(size.sum())]


def repeated_words(numbers: np.ndarray, window: int = 3) -> int:
    """Words inside a window of words that occurs at least twice, the first included."""
    n = len(numbers) - window + 1
    if n < 2:
        return 0
    code = numbers[:n]
    for k in range(1, window):
        pairs = code * (numbers.max() + 1) + numbers[k:n + k]
        code = np.unique(pairs, return_inverse=True)[1]
    twice = np.bincount(code)[code] > 1
    covered = np.zeros(len(numbers), bool)
    for k in range(window):
        covered[k:n + k] |= twice
    return int(covered.sum())


def repeated_lines(raw: bytes) -> int:
    """Lines holding a word that equal an earlier line."""
    return sum(n - 1 for line, n in Counter(raw.split(b"\n")).items() if n > 1 and line.strip(_WHITE))


def _measure(raw: bytes, words: _Words) -> tuple:
    split = raw.split()
    if not split:
        return 0, 0, len(raw.translate(None, _NOT_SYMBOLS)), 0, 0, None, None, None
    numbers = words.numbers(split)
    chars = len(raw.translate(None, _WHITE).decode("utf-8", "surrogatepass"))
    tokens = words.tokens_of(numbers)
    counts = np.bincount(tokens)
    share = counts[counts > 0] / len(tokens)
    n_bytes = sum(int(counts[i]) for i in words.codec.byte_ids if i < len(counts))
    return (len(split), chars, len(raw.translate(None, _NOT_SYMBOLS)), repeated_lines(raw), repeated_words(numbers),
            chars / len(tokens), n_bytes / len(tokens), float(-(share * np.log2(share)).sum()))


def measure(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
            lang_col: str = "lang") -> DataFrame:
    """Counts and vocabulary fit of every whole text.

    Returns id, language, word and line counts, and characters per token,
    share of byte tokens and token entropy in bits. A text without words,
    null included, has zero counts and null measures.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(PieceCodec(model))
        for batch in batches:
            rows = []
            for text in batch.column(2):
                if len(words.number) > _GENERATION or words.held > _GENERATION_BYTES:
                    words.older = None
                    words = _Words(words.codec, words)
                rows.append(_measure(to_bytes(text.as_py()), words))
            kinds = [pa.int64()] * len(_COUNTS) + [pa.float64()] * len(_MEASURES)
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)] if rows else [
                pa.array([], kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns],
                                             ["id", "lang", *_COUNTS, *_MEASURES])

    slim = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
                       valid_text(F.col(text_col)).alias("text"))
    schema = ", ".join([f"id {slim.schema['id'].dataType.simpleString()}", "lang string",
                        *[f"{c} bigint" for c in _COUNTS], *[f"{c} double" for c in _MEASURES]])
    return slim.mapInArrow(tidy(run), schema)


def _fits(reject_at: float, byte_band: float, band: float) -> Column:
    """Verdict from deviations in units of the language's spread; null measures fit."""
    unfit = F.col("chars_per_token_dev") + F.col("token_entropy_dev") < -reject_at
    unfit |= F.col("byte_share_dev") > byte_band
    for m in _MEASURES:
        unfit |= F.abs(f"{m}_dev") > band
    return ~F.coalesce(unfit, F.lit(False))


# Least spread of each measure, so that a small or uniform language does not reject ordinary texts.
_LEAST_SPREAD = {"chars_per_token": 0.03, "byte_share": 0.02, "token_entropy": 0.08}
# The same for a language judged by the texts of others, as languages differ more than their texts do.
_FOREIGN_SPREAD = {"chars_per_token": 0.4, "byte_share": 0.1, "token_entropy": 0.3}
_FEW = 20         # texts under which a median says little
_CLASSES = 64     # powers of two that a word count can reach


def _trend(classes: DataFrame, own: DataFrame) -> dict[str, Column]:
    """What a text's length adds to each measure, learned from all languages.

    Lengths that few texts have take the value of the nearest one that enough have.
    """
    found = classes.join(own, ["_lang", "_null"]).groupBy("length_class").agg(
        F.sum("n").alias("n"),
        *[F.percentile(F.col(f"{m}_median") - F.col(f"{m}_own"), 0.5, F.col("n")).alias(m) for m in _MEASURES]).collect()  # one row a class
    enough = min(_FEW, max((r.n for r in found), default=0))
    known = [r for r in found if r.n >= enough]
    nearest = [min(known, key=lambda r: (abs(r.length_class - c), r.length_class), default=None) for c in range(_CLASSES)]
    return {m: F.element_at(F.array(*[F.lit(float(r[m] or 0) if r else 0.0) for r in nearest]),
                            (F.col("length_class") + 1).cast("int")) for m in _MEASURES}


def _bands(judged: DataFrame) -> DataFrame:
    """Middle and spread of each measure by language and length class.

    The middle is the median of the class. A class of few texts takes that of
    its language, a language of few texts that of all languages, each moved
    by the trend over length.
    """
    kin = ["_lang", "_null"]
    classes = judged.groupBy(*kin, "length_class").agg(
        F.count(F.lit(1)).alias("n"), *[F.percentile_approx(m, 0.5).alias(f"{m}_median") for m in _MEASURES])
    trend = _trend(classes, judged.groupBy(*kin).agg(*[F.percentile_approx(m, 0.5).alias(f"{m}_own") for m in _MEASURES]))
    level = [F.percentile_approx(F.col(m) - trend[m], 0.5).alias(f"{m}_level") for m in _MEASURES]
    every = judged.agg(*level).first()
    foreign = F.col("n_lang") < _FEW
    languages = judged.groupBy(*kin).agg(F.count(F.lit(1)).alias("n_lang"), *level)
    middles = classes.join(languages, kin).select(*kin, "length_class", foreign.alias("foreign"), *[
        F.when(F.col("n") >= _FEW, F.col(f"{m}_median"))
         .otherwise(F.when(foreign, F.lit(every[f"{m}_level"])).otherwise(F.col(f"{m}_level")) + trend[m])
         .alias(f"{m}_mid") for m in _MEASURES])
    spreads = judged.join(middles, [*kin, "length_class"]).groupBy(*kin).agg(
        *[F.when(F.first("foreign"), F.lit(_FOREIGN_SPREAD[m])).otherwise(
            F.greatest(1.4826 * F.percentile_approx(F.abs(F.col(m) - F.col(f"{m}_mid")), 0.5), F.lit(_LEAST_SPREAD[m])))
          .alias(f"{m}_spread") for m in _MEASURES])
    return middles.drop("foreign").join(spreads, kin)


def quality_verdicts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang", min_words: int = 50, max_repeated: int = 50,
                     reject_at: float = 6.0, byte_band: float = 6.0, band: float = 10.0) -> DataFrame:
    """Counts, vocabulary fit and verdict for every row of ``docs``.

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeated`` per cent of them in repeated three-word windows. Of the
    others, a text is rejected if its characters per token and token entropy
    lie, added up, ``reject_at`` spreads below the median, or its share of
    byte tokens ``byte_band`` spreads above, or if any of the three lies more
    than ``band`` spreads to either side. Medians are those of texts of
    the same language and power of two of words, as entropy grows with
    length; spreads are median absolute deviations over the language. Where
    such texts are few, the medians follow from other lengths or languages. A
    null language is a language of its own.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    rows = stored(measure(docs, model, id_col, text_col, lang_col)
                  .withColumn("base_failed", failed)
                  .withColumn("length_class", F.floor(F.log2(F.greatest("n_words", F.lit(1))))), "fertility")
    kin = [F.coalesce("lang", F.lit("")).alias("_lang"), F.col("lang").isNull().alias("_null")]
    rows = rows.select("*", *kin)
    bands = _bands(rows.filter(~F.col("base_failed")))
    scored = rows.join(bands, ["_lang", "_null", "length_class"], "left").withColumns(
        {f"{m}_dev": (F.col(m) - F.col(f"{m}_mid")) / F.col(f"{m}_spread") for m in _MEASURES})
    return scored.select(F.col("id").alias(id_col), *_COUNTS, "base_failed",
                         (~F.col("base_failed") & _fits(reject_at, byte_band, band)).alias("kept"), *_MEASURES)


def keep_fitting(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text is kept, whatever their id.

    Rows that share id and text stay if any of them is kept.
    """
    key = row_key(F.col(id_col), F.col(text_col)).alias("key")
    verdicts = quality_verdicts(docs.select(key, F.col(text_col).alias("text"), F.col(lang_col).alias("lang")), model, "key")
    whole = docs.select(key, F.struct("*").alias("doc"))
    return whole.join(verdicts.filter("kept").select("key").distinct(), "key", "left_semi").select("doc.*")

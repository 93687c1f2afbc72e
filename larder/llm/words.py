"""Text helpers shared by the corpus operators: words, checks and storage."""

from __future__ import annotations

import ctypes
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from larder.session import scratch_path

# A word is a run of characters other than space and the five ASCII white
# space controls. ``bytes.split()`` cuts UTF-8 text at exactly these bytes.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def to_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of a text; null counts as empty."""
    return text.encode("utf-8", "surrogatepass") if text else b""


def valid_text(text: Column) -> Column:
    """The text with bytes that are not UTF-8 replaced by U+FFFD; workers can read no other text."""
    return F.make_valid_utf8(text)


def word_count(text: Column) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def held_out(doc_id: Column, folds: int, fold: int = 1) -> Column:
    """Whether crc32 of the id, written as text, falls in the held-out fold.

    A null id is hashed as the empty text, so its row has a defined fold.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def row_key(id_: Column, text: Column) -> Column:
    """Names a row where ids are null or shared by different texts; sorts by id, null ids last."""
    return F.struct(id_.isNull().alias("no_id"), id_.alias("id"), F.xxhash64(text).alias("text"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows to the shared folder and read them back.

    Cuts the lineage with a table that survives the loss of any executor.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _give_back_memory() -> None:
    pa.default_memory_pool().release_unused()
    try:
        ctypes.CDLL(None).malloc_trim(0)
    except (AttributeError, OSError):  # not every C library can
        pass


def tidy(task: Callable) -> Callable:
    """A task over record batches that returns freed memory to the system when it ends.

    Worker processes are used again by later tasks and stages, and what they
    keep counts towards their executor's limit.
    """
    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        _give_back_memory()

    return run


def tidy_group(task: Callable) -> Callable:
    """The same for a task over one group's table."""
    def run(table):
        result = task(table)
        _give_back_memory()
        return result

    return run


def parts_for(total: int, per_part: int) -> int:
    """Number of parts that keeps each near ``per_part`` units; at least 1."""
    return max(1, math.ceil(total / per_part))

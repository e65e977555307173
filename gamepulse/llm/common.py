"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.session import job_folder

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = " \t\n\x0b\x0c\r"


def _byte_characters() -> dict[int, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: 0x100 + k for k, b in enumerate(others)}


BYTE_CHARACTERS = _byte_characters()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body reads it.

    A plain column read inside a higher-order function may be computed anew for
    each element; a lambda variable is not.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text, split at ``SEPARATORS``; none for null or blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SEPARATORS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "[ \\t\\n\\x0B\\f\\r]+")
    )


def count_words(text: Column) -> Column:
    """How many words ``words`` finds, as a long."""
    return F.size(words(text)).cast("long")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fresh(name: str, taken: list[str]) -> str:
    """A column name that no column in ``taken`` has, whatever their case."""
    lowered = {c.lower() for c in taken}
    while name.lower() in lowered:
        name = f"{name}_{uuid.uuid4().hex[:6]}"
    return name


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table of the corpus."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def release_memory() -> None:
    """Return freed memory of a Python worker to the system, as the worker lives on for later tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)

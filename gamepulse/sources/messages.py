"""The message table: keyed JSON messages on report topics.

A message row is ``(topic, partition, offset, timestamp, key, value)``;
``(topic, partition, offset)`` identifies a message. The table is read either
bounded, between offsets per partition, or as an unbounded file stream that
delivers each stored message once and checkpoints the files it has read.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse import schemas
from gamepulse.sources.tables import read_table, table_path


def bounded_topic(
    messages: DataFrame,
    topic: str,
    starting: Mapping[int, int] | None = None,
    ending: Mapping[int, int] | None = None,
) -> DataFrame:
    """Messages of ``topic`` with ``start <= offset < end`` in their partition.

    ``starting`` and ``ending`` map partitions to offsets; a partition that is
    not named is read from the earliest, or to the latest, message. All
    columns pass unchanged. The predicates are plain comparisons, so they are
    pushed down to the scan.
    """
    rows = messages.where(F.col("topic") == F.lit(topic))
    cond = F.lit(True)
    for part, off in (starting or {}).items():
        cond = cond & ~((F.col("partition") == F.lit(int(part))) & (F.col("offset") < F.lit(int(off))))
    for part, off in (ending or {}).items():
        cond = cond & ~((F.col("partition") == F.lit(int(part))) & (F.col("offset") >= F.lit(int(off))))
    return rows.where(cond)


def read_bounded_topic(spark: SparkSession, root: str, topic: str, starting=None, ending=None) -> DataFrame:
    return bounded_topic(read_table(spark, root, "wire_messages"), topic, starting, ending)


def _is_local_file(path: str) -> bool:
    return "://" not in path and os.path.isfile(path)


def read_stream_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """An unbounded parquet file stream over a table folder, earliest first.

    New files that appear in the folder are picked up by later micro-batches;
    the files already read are recorded in the query's checkpoint. A table
    stored as a single file is streamed through its folder with a file name
    filter.
    """
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_local_file(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def stream_messages(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream_table(
        spark, table_path(root, "wire_messages"), schemas.MESSAGES, max_files_per_trigger
    )

"""Writers for topics and report stores.

* A topic is a folder of parquet files of ``(key, value)`` messages; writes
  append.
* A batch report store is partitioned by ``day``. Replacing a day rewrites
  exactly the days present in the new result (dynamic partition overwrite),
  so a rerun of a day never duplicates rows and other days stay untouched.
* ``replace_output`` writes one output of a batch job; a rerun replaces it.
* ``publish_once`` writes one output of one micro-batch to its own folder and
  skips it when a completed earlier attempt already published it, which
  makes a retried batch id publish nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.functions.time import utc_date
from gamepulse.session import setting

REPLACE_DAYS = "replace_days"
REPLACE_ALL = "replace_all"
APPEND = "append"
#: A task that writes a table by folder keeps a file open for each of up to this many, instead of sorting its rows by folder.
OPEN_FOLDERS = 8
NULL_DAY = "__HIVE_DEFAULT_PARTITION__"  # the folder that Spark gives rows without a day


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def publish_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` to ``path`` unless a completed write is already there.

    Spark's commit protocol writes ``_SUCCESS`` only when the whole write has
    committed, so its presence means the output is complete. Returns whether
    this call wrote.
    """
    if path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        return False
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def replace_output(df: DataFrame, path: str) -> None:
    """Write an output of a batch job, replacing what an earlier run left there."""
    df.write.mode("overwrite").parquet(path)


def stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a parquet table at ``path`` and return it read back.

    A written table cuts the lineage like a reliable checkpoint, but in a
    columnar format that later readers prune and filter; when the rows are
    also an output of the job they are written only once.
    """
    writer, reader = df.write.mode("overwrite"), df.sparkSession.read
    if partition_by:
        # A table without rows has no folders, and so no file to tell its columns.
        reader = reader.schema(df.schema)
        with setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FOLDERS)):
            writer.partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)
    return reader.parquet(path).select(*df.columns)


def write_topic(messages: DataFrame, folder: str, topic: str, mode: str = APPEND) -> None:
    """Write keyed messages ``(key, value, ...)`` to ``topic`` under ``folder``.

    They are appended; ``overwrite`` replaces the topic, as a new snapshot does.
    """
    messages.write.mode(mode).parquet(f"{folder.rstrip('/')}/{topic}")


def write_by_day(report: DataFrame, store: str, *, mode: str = REPLACE_DAYS, time_col: str = "timestamp") -> None:
    """Write a report partitioned by UTC ``day`` of ``time_col``.

    ``replace_days`` replaces the stored rows of every day the report holds
    and leaves other days alone; ``replace_all`` replaces the whole store;
    ``append`` adds rows.
    """
    rows = report.withColumn("day", utc_date(time_col))
    writer = rows.write.partitionBy("day")
    if mode == REPLACE_DAYS:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == REPLACE_ALL:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    elif mode == APPEND:
        writer = writer.mode("append")
    else:
        raise ValueError(f"unknown write mode {mode}")
    writer.parquet(store)


def drop_rows_before(spark: SparkSession, store: str, cutoff: dt.datetime, time_col: str = "timestamp") -> None:
    """Delete the rows of a day-partitioned store from before ``cutoff`` (with a time zone), or without a time.

    Days that end before the cutoff are emptied unread. Only the day that holds
    the cutoff is rewritten: Spark stages its remaining rows and replaces the
    day when they are complete, so a failed run loses none of them. Later days
    are not touched, and a second run finds nothing to do.
    """
    rows = spark.read.parquet(store)
    cut_day = F.lit(cutoff.astimezone(dt.timezone.utc).date())
    late_enough = F.col(time_col) >= F.lit(cutoff).cast("timestamp")
    expired = [r.day for r in rows.where(F.col("day").isNull() | (F.col("day") < cut_day)).select("day").distinct().collect()]

    at_cut = rows.where(F.col("day") == cut_day)
    if not at_cut.where(~late_enough).isEmpty():
        survivors = at_cut.where(late_enough)
        if survivors.isEmpty():
            expired.append(cutoff.astimezone(dt.timezone.utc).date())
        else:
            writer = survivors.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("day").parquet(store)

    nothing = spark.createDataFrame([], rows.drop("day").schema)
    for day in expired:
        nothing.write.mode("overwrite").parquet(f"{store}/day={day or NULL_DAY}")


def read_store(spark: SparkSession, store: str, columns: list[str] | None = None) -> DataFrame:
    """Read a report store, without its partition column unless asked for."""
    df = spark.read.parquet(store)
    if columns is not None:
        return df.select(*columns)
    return df.drop("day")

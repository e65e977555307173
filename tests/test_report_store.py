"""The report store is built from events that are judged once and stored without what no report reads."""

from pyspark.sql import functions as F

from compare import assert_same_rows
from gamepulse import batch_jobs as B
from stored_tables import data_dir


def _staged(monkeypatch) -> list:
    """Collects the tables that a job stores between its steps."""
    tables, stage = [], B.stage

    def keep(df, path, partition_by=None):
        tables.append(stage(df, path, partition_by))
        return tables[-1]

    monkeypatch.setattr(B, "stage", keep)
    return tables


def test_retention_counts_the_recent_rows_of_the_single_reports(spark, monkeypatch):
    root, cutoff = data_dir("odd"), F.lit(B.DEFAULT_RETENTION_AS_OF - B.RETENTION).cast("timestamp")
    tables = _staged(monkeypatch)
    got = B.report_retention_job(spark, root).collect()
    want = []
    for name in B.REPORTS:
        rows = getattr(B, name)(spark, root)
        if name in B.MINUTE_REPORTS:
            rows = rows.where(F.col("timestamp") >= cutoff)
        want += rows.groupBy(F.lit(name).alias("report"), "timestamp").count().collect()
    assert_same_rows(got, want, "report_retention_job")

    enriched = B._enriched_purchases(spark, root).count(), B._enriched_matches(spark, root).count()
    events, = tables
    assert tuple(events.where(F.col("event_type") == kind).count() for kind in ("purchase", "match")) == enriched


def test_a_table_stored_by_folder_is_written_without_a_sort(spark, tmp_path, monkeypatch):
    name, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before = spark.conf.get(name)
    numbers = spark.range(20).withColumn("last", (F.col("id") % 3).cast("string"))
    writer = type(numbers.write)
    monkeypatch.setattr(writer, "parquet", lambda self, path, f=writer.parquet: seen.append(spark.conf.get(name)) or f(self, path))
    stored = B.stage(numbers, f"{tmp_path}/numbers", ["last"])
    assert_same_rows(stored.collect(), [(i, str(i % 3)) for i in range(20)], "numbers")
    assert int(seen[0]) >= 3 and spark.conf.get(name) == before

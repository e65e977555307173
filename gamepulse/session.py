"""Session settings and the shared working folder of a job.

Jobs that persist state (stream checkpoints, report stores, profile tables)
or cut lineage write under the folder the cluster names in
``spark.checkpoint.dir``. The library never invents a machine-local folder:
a cluster must name a shared one.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "gamepulse", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: day and minute boundaries are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """What is planned inside sees ``name`` set to ``value``; the session keeps its own value."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Unset on a cluster is an error; in local mode a folder on the local disk
    stands in for it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set: jobs that keep state need a shared folder"
            )
        # In local mode the machine's own disk is the shared storage.
        root = _LOCAL_ROOTS.setdefault(
            spark.sparkContext.applicationId, tempfile.mkdtemp(prefix="gamepulse-checkpoints-")
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def side_by_side(spark: SparkSession, run: Callable[[str], None], names: Iterable[str]) -> None:
    """Call ``run`` for each name at the same time, so that the Spark jobs of one fill what the others leave idle."""
    names = list(names)
    with ThreadPoolExecutor(len(names)) as pool:
        # Each thread gets its own copy of the caller's job group, so stopping a stream stops these jobs too.
        for done in [pool.submit(inheritable_thread_target(spark)(run), name) for name in names]:
            done.result()

"""Session settings and the shared folder for durable intermediate tables."""

from __future__ import annotations

import atexit
import contextlib
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

# Settings the screening jobs rely on; a cluster's own defaults for anything else stand.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(app: str = "ledgerwatch", cores: str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for tests and single-machine runs (UI off, AQE on)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g")
               .config("spark.ui.showConsoleProgress", "false"))
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not shared_dir_or_none(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir_or_none(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location (``spark.checkpoint.dir``).

    Reports, run logs and lineage cuts go here so that every executor can read them
    and a lost executor loses nothing.
    """
    base = shared_dir_or_none(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return "/".join([base.rstrip("/"), *parts])


def materialise(df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Compute ``df`` once, as a Parquet table of its own in the shared checkpoint folder.

    Used where one result feeds many branches of a run: each branch then reads only the
    columns and row groups it needs instead of recomputing (and re-shuffling) its inputs,
    plans stay small, nothing stays cached, and a lost executor loses nothing.  The tables go when
    the program ends, or with ``remove_run_tables``."""
    spark = df.sparkSession
    folder = shared_dir(spark, "ledgerwatch", "run-tables", _RUN)
    if folder not in _run_folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        _run_folders[folder] = path.getFileSystem(spark._jsc.hadoopConfiguration()), path
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# This program's own folders of run tables.
_RUN = uuid.uuid4().hex
_run_folders: dict[str, tuple] = {}


def remove_run_tables() -> None:
    """Delete the tables that ``materialise`` has written in this program.  Results that still read them
    can't be used any more."""
    while _run_folders:
        system, path = _run_folders.popitem()[1]
        system.delete(path, True)


@atexit.register
def _remove_at_exit() -> None:
    # Spark may have gone first; what it leaves then goes with the shared folder.
    with contextlib.suppress(Py4JError, OSError):
        remove_run_tables()

"""Session helpers for command-line runs and tests, plus the shared
checkpoint folder used to cut long lineages."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "panelcast") -> SparkSession:
    """A local session with the settings the jobs assume: UTC, AQE, no UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (spark.checkpoint.dir).

    Only a local session without one (tests, a laptop) gets a fresh local
    folder; on a cluster a missing setting is an error, because executors
    must reach checkpoints and written state from any machine."""
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        current = tempfile.mkdtemp(prefix="panelcast-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return spark.sparkContext.getCheckpointDir() or current


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared checkpoint folder for a job's own tables."""
    base = ensure_checkpoint_dir(spark)
    import uuid

    path = os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def write_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write `df` as Parquet (into `path`, else a fresh folder under the shared
    checkpoint folder) and return the table read back.

    Fitted lookups and state are written this way so later steps read a small,
    already-computed table instead of re-running the plan that made it."""
    spark = df.sparkSession
    target = path or work_dir(spark, name)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise into the shared checkpoint folder so that a lost executor
    only recomputes from here, not from the scan."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

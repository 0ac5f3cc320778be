"""Spark session settings and the shared working folder of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. Shuffle partitions stay a deployment choice; AQE coalesces
# small shuffles and splits skewed join partitions at run time.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "kpi_ledger",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable job settings to an existing session."""
    for key, value in JOB_CONF.items():
        if key.startswith("spark.ui."):
            continue
        spark.conf.set(key, value)


def ensure_shared_dir(spark: SparkSession) -> str:
    """The folder that every process of the session shares, also set for ``checkpoint()``.

    ``spark.checkpoint.dir`` names it. A session without that setting gets a fresh folder inside
    its warehouse, which is shared as well.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not context.getCheckpointDir():
            context.setCheckpointDir(configured)
        return configured
    if not context.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        context.setCheckpointDir(f"{warehouse}/_runs-{uuid.uuid4().hex[:12]}")
    return context.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run inside the shared folder."""
    return f"{ensure_shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    ensure_shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in a fresh folder of the shared folder, and read back.

    Later steps read the files instead of repeating the work, whichever executors are lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

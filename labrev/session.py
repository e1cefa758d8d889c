"""A Spark session configured for the report, and the shared folder for staged data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the report relies on; every one is a standard Spark option.
REPORT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "labrev", conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the report's settings (plus ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**REPORT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for staged data: the session's checkpoint directory.

    It is read from the SparkContext (set by ``spark.checkpoint.dir``). Only a
    local-mode session without one gets a fresh temporary folder, since on a
    cluster a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running report jobs on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="labrev-checkpoint-"))
    return sc.getCheckpointDir()


def stage_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Used where several branches of one plan read the same intermediate result:
    it is computed once, the lineage is cut, and a lost executor costs a re-read
    of shared files instead of a recomputation from the raw dump.
    """
    path = f"{shared_dir(spark).rstrip('/')}/staged/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)

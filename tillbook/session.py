"""Spark session settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tillbook", **conf: str) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and UTC time.

    Extra settings are passed as keyword arguments with dots replaced by
    double underscores, e.g. spark__sql__shuffle__partitions="8".
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    for k, v in conf.items():
        b = b.config(k.replace("__", "."), v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir; jobs that cut lineage write there."""
    d = (
        spark.sparkContext.getCheckpointDir()
        or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        or spark.conf.get("spark.checkpoint.dir", None)
    )
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return d

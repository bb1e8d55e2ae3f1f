"""Session helpers: configuration the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that suit every job in this package: adaptive execution re-plans joins and
# partition counts at run time and splits skewed shuffle partitions; UTC keeps hour
# buckets independent of the machine's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def builder(app_name: str = "wordmill", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the recommended settings; add cluster settings on top."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stream state, as the session names it.

    Jobs that cut lineage or keep durable state need a folder every executor can reach.
    It comes from ``spark.checkpoint.dir`` (or a directory already set on the context);
    this function never invents one, because a machine-local folder is wrong on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: give the session a shared folder for checkpoints"
        )
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir

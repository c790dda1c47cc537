"""Files and tables on shared storage, listed through Hadoop's file system: any store that Spark writes will do."""

from __future__ import annotations

from pyspark.sql import SparkSession


def finished_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the completely written tables directly below ``folder``; none if it does not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    done = lambda p: fs.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if done(s.getPath()))


def tasks_for(spark: SparkSession, size: int) -> int:
    """How many tasks should read ``size`` bytes, by the setting that divides files among tasks."""
    share = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return max(1, -(-size // spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(share)))

"""Where jobs write intermediate and result tables: a fresh folder under the
cluster's shared checkpoint folder (`spark.checkpoint.dir`)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (SparkContext.setCheckpointDir) to a shared folder")
    return root.rstrip("/")


def scratch(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of a job."""
    return f"{checkpoint_root(spark)}/feedline/{name}-{uuid.uuid4().hex[:12]}"


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and parents) through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).mkdirs(p)


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write df once as Parquet into a new scratch folder and read it back.

    For jobs that scan the same rows in several passes: later passes read
    the narrow table instead of recomputing it (payload parsing,
    de-duplication) in every branch, and lineage stops here, so a lost
    executor recomputes from the table.
    """
    spark = df.sparkSession
    path = scratch(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def publish(spark: SparkSession, root: str, path: str) -> None:
    """Make `path` the folder that readers of `root` are sent to, at once."""
    version = len(children(spark, f"{root}/published"))
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.parquet(f"{root}/published/v={version}")


def published(spark: SparkSession, root: str) -> str:
    """The folder published last under `root`."""
    done = [n for n in children(spark, f"{root}/published") if "_SUCCESS" in children(spark, f"{root}/published/{n}")]
    return spark.read.parquet(f"{root}/published/{max(done, key=lambda n: int(n[2:]))}").first()["path"]

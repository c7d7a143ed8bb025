"""Intermediate tables in the folder that all executors share.

Writing a step and reading it back cuts its lineage: a lost executor then costs
a re-read instead of a recomputation, and a step that two later ones use runs
once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paddock.session import ensure_checkpoint_dir

_written: list[str] = []


def new_folder(spark: SparkSession, label: str) -> str:
    """Path of a folder that doesn't exist yet, under ``spark.checkpoint.dir``."""
    root = ensure_checkpoint_dir(spark)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    _written.append(path)
    return path


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and return the stored table."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_saved(spark: SparkSession) -> None:
    """Delete the folders that this module named in this process, once results built on them are stored."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    while _written:
        path = jvm.org.apache.hadoop.fs.Path(_written.pop())
        path.getFileSystem(conf).delete(path, True)

"""Folders for files that one job writes and reads again.

They lie under `spark.checkpoint.dir`, which the driver and all executors
share. In local mode that setting may be absent; then a new temporary folder
takes its place.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder that every executor can reach."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set("spark.checkpoint.dir", root)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of df, written once as Parquet and read back, so that later steps and retries don't recompute them."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_frames(frames: DataFrame, path: str, rows_per_file: int) -> None:
    """Write the one binary column of frames as plain binary files, a zero byte after each frame.

    Spark's own writer does it, so the files reach any store that Spark can
    write to, and those of failed or repeated attempts never show.
    """
    column = frames.columns[0]
    frames.select(frames[column].cast("string").alias("value")).write.option("lineSep", "\0").option(
        "maxRecordsPerFile", rows_per_file).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, content) of every file written by `write_frames`."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")

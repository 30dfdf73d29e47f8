"""Saved intermediate results and files in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from shoplens.session import checkpoint_root


def pinned(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder.

    Later passes read the saved rows, so they agree with each other and survive the loss
    of the executors that computed them.
    """
    checkpoint_root(df.sparkSession)  # registers a folder where none is configured
    return df.checkpoint()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no other run uses."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written as Parquet below the shared folder and read again.

    Unlike :func:`pinned`, the size on disk is known to later plans, so Spark can decide by
    itself whether a join may broadcast them.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, for files in formats Spark does not write itself."""
    return fs.FileSystem.from_uri(path)


def write_file(path: str, write) -> None:
    """Create ``path`` by calling ``write(stream)``, complete or not at all.

    The bytes go to a name of their own first, so a repeated or speculative task can never
    leave a mixture: the last one to finish replaces the file with equal content.
    """
    system, name = file_system(path)
    attempt = f"{name}.{uuid.uuid4().hex[:8]}.tmp"
    system.create_dir(name.rpartition("/")[0], recursive=True)
    with system.open_output_stream(attempt) as stream:
        write(stream)
    system.move(attempt, name)

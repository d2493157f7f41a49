"""Publishing finished outputs so that readers never see a half-written one.

An output is written completely into a staging folder and then renamed into place.  A
rename within one file system is atomic for folders on HDFS and local disks, so a reader
sees either the previous output or the new one.  A replaced output is moved aside under
``_replaced`` next to it, never deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from carryover.session import FileSystem

SUCCESS_MARKER = "_SUCCESS"


def staging_path(final: str, attempt: str) -> str:
    parent, name = final.rstrip("/").rsplit("/", 1)
    return f"{parent}/_staging/{attempt}/{name}"


def attempt_folder(final: str, attempt: str) -> str:
    parent = final.rstrip("/").rsplit("/", 1)[0]
    return f"{parent}/_staging/{attempt}"


def discard_attempt(spark: SparkSession, folder: str) -> None:
    """Remove this run's own staging folder once everything in it has been published."""
    fs = FileSystem(spark, folder)
    if fs.exists(folder) and not fs.list_names(folder):
        fs.delete(folder)


def is_complete(spark: SparkSession, path: str) -> bool:
    fs = FileSystem(spark, path)
    return fs.exists(f"{path}/{SUCCESS_MARKER}")


def publish(spark: SparkSession, staged: str, final: str) -> None:
    """Move the complete folder ``staged`` to ``final``, moving any previous one aside."""
    fs = FileSystem(spark, final)
    if not fs.exists(f"{staged}/{SUCCESS_MARKER}"):
        raise RuntimeError(f"refusing to publish incomplete output {staged}")
    parent, name = final.rstrip("/").rsplit("/", 1)
    fs.mkdirs(parent)
    if fs.exists(final):
        aside = f"{parent}/_replaced/{uuid.uuid4().hex[:12]}"
        fs.mkdirs(aside)
        if not fs.rename(final, f"{aside}/{name}"):
            raise RuntimeError(f"could not move the previous {final} aside")
    if not fs.rename(staged, final):
        raise RuntimeError(f"could not publish {staged} as {final}")

"""Outputs whose readers see the previous version or the new one, on any file store.

Renaming a folder is not atomic on object stores.  So every version is written to a folder of its own and
then named by a pointer: an empty file whose name holds a running number and the version's folder.
Creating one file is atomic everywhere, and the pointer with the highest number counts.  Nothing is
renamed, overwritten or deleted; old versions stay until the store's own retention removes them.

A target may have several parts, such as one for each run that adds rows to it.  Writing a part again
replaces that part alone, so an append can be repeated without adding rows twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from carryover.session import FileSystem

POINTERS = "_current"


def publish_version(spark: SparkSession, target: str, write: Callable[[str], object], part: str = "all") -> str:
    """Let ``write`` fill a new folder, then make it the current version of ``part``; returns the folder."""
    name = quote(part, safe="")
    version = uuid.uuid4().hex[:12]
    folder = f"{target.rstrip('/')}/{name}/{version}"
    write(folder)
    fs, pointers = FileSystem(spark, target), f"{target.rstrip('/')}/{POINTERS}/{name}"
    last = max((int(p.split("-")[0]) for p in fs.list_names(pointers)), default=0)
    fs.write_text(f"{pointers}/{last + 1:09d}-{version}", "")
    return folder


def current_versions(spark: SparkSession, target: str) -> dict[str, str]:
    """The folder of every part's current version, by the part's name as it stands in the path."""
    fs, root = FileSystem(spark, target), target.rstrip("/")
    parts = fs.list_names(f"{root}/{POINTERS}")
    return {part: f"{root}/{part}/{fs.list_names(f'{root}/{POINTERS}/{part}')[-1].split('-')[1]}" for part in parts}


def publish_table(df: DataFrame, target: str, part: str = "all") -> None:
    """Replace the rows that ``part`` has in the table at ``target``; other parts stay as they are."""
    publish_version(df.sparkSession, target, df.write.parquet, part)


def read_published(spark: SparkSession, target: str, parts: list[str] | None = None) -> DataFrame | None:
    """The rows of the current versions of all parts (or of the named ones), or None where there are none."""
    names = None if parts is None else {quote(part, safe="") for part in parts}
    folders = [folder for name, folder in current_versions(spark, target).items() if names is None or name in names]
    return spark.read.parquet(*folders) if folders else None

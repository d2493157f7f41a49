"""A digest of whole rows, for comparing rows without moving their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_digest(df: DataFrame, columns: list[str] | None = None) -> Column:
    """The first 16 bytes of the SHA-256 of the named columns (default: all); equal when all of them are, null
    matching null.

    Digests do not compress, so their length counts wherever they are stored or shuffled.
    Times enter as text with their microseconds, which JSON would cut to milliseconds.
    """
    times = (T.TimestampType, T.TimestampNTZType)
    kinds = {f.name: f.dataType for f in df.schema.fields}
    values = [F.col(f"`{c}`").cast("string") if isinstance(kinds[c], times) else F.col(f"`{c}`") for c in columns or df.columns]
    row = F.struct(*[v.alias(f"c{i}") for i, v in enumerate(values)])
    return F.substring(F.unhex(F.sha2(F.to_json(row, {"ignoreNullFields": "false"}), 256)), 1, 16)

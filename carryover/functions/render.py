"""Render typed columns as export text, column by column from the schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carryover.functions.dates import us_datetime_text


def render_value(c: Column, dtype: T.DataType, null_as: str | None = "") -> Column:
    """Text of one value: digits for integers, US text for timestamps, 'True'/'False' for
    booleans, plain decimals, strings unchanged; null becomes ``null_as``."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = us_datetime_text(c)
    elif isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    elif isinstance(dtype, T.StringType):
        text = c
    else:
        text = c.cast("string")
    return text if null_as is None else F.coalesce(text, F.lit(null_as))


def render_text(df: DataFrame, null_as: str | None = "") -> DataFrame:
    """Every column of ``df`` as text, names and order unchanged."""
    return df.select(
        *[render_value(F.col(f"`{f.name}`"), f.dataType, null_as).alias(f.name) for f in df.schema.fields]
    )

"""The target system's pipe-delimited dialect.

Fields are joined with '|'.  A non-empty field (header names and numbers included) is
written in double quotes, with each backslash doubled and each double quote preceded by a
backslash; null and '' are written as nothing.  Line breaks inside fields stay as they are.
Files start with a UTF-8 byte order mark and lines end with CR LF.

Lines are built as column expressions and written with the text writer, so every task
writes its own part in parallel; the header goes into a one-row part that sorts first.  A
"file" is therefore a folder of parts whose concatenation in name order is the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carryover.functions.render import render_value

DELIMITER = "|"
QUOTE = '"'
ESCAPE = "\\"
BOM = "\ufeff"
LINE_END = "\r\n"


def quote_field(text: Column) -> Column:
    """One field in the dialect: '' for null or empty, else quoted with escapes."""
    escaped = F.replace(F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE + ESCAPE)), F.lit(QUOTE), F.lit(ESCAPE + QUOTE))
    return F.when(text.isNull() | (text == F.lit("")), F.lit("")).otherwise(
        F.concat(F.lit(QUOTE), escaped, F.lit(QUOTE))
    )


def quote_text(text: str | None) -> str:
    """The same quoting for a value known on the driver (header names)."""
    if text is None or text == "":
        return ""
    return QUOTE + text.replace(ESCAPE, ESCAPE + ESCAPE).replace(QUOTE, ESCAPE + QUOTE) + QUOTE


def header_line(names: list[str]) -> str:
    return DELIMITER.join(quote_text(n) for n in names)


def data_lines(df: DataFrame) -> DataFrame:
    """(line) for every row of ``df``: values rendered as export text, then quoted."""
    fields = [quote_field(render_value(F.col(f"`{f.name}`"), f.dataType, null_as="")) for f in df.schema.fields]
    return df.select(F.concat_ws(DELIMITER, *fields).alias("line"))


def delimited_lines(df: DataFrame, header: list[str] | None = None) -> DataFrame:
    """(is_header, line): the header line, then one line per row, without BOM or line ends."""
    spark: SparkSession = df.sparkSession
    names = header or df.columns
    head = spark.createDataFrame([(True, header_line(names))], "is_header boolean, line string")
    return head.unionByName(data_lines(df).select(F.lit(False).alias("is_header"), "line"))


def write_delimited(df: DataFrame, path: str, header: list[str] | None = None, bom: bool = True) -> int:
    """Write ``df`` as a delimited file (a folder of parts) at ``path``, replacing it; returns
    the number of data rows written.

    The header, with the byte order mark, is the only row of the first part, so it comes
    first however the data parts are split; the data parts are written in parallel.  Rows are
    counted by an observation on the write itself (fields may hold line breaks, so counting
    lines of the file would not give the row count).  The observation stands before the lines are
    built, so Spark compiles the lines apart from the joins below: in one method with them, the code
    of a wide file passes the 8000 bytes up to which the JVM compiles it, and runs interpreted.
    """
    spark = df.sparkSession
    names = header or df.columns
    first = (BOM if bom else "") + header_line(names)
    head = spark.createDataFrame([(first,)], "value string").coalesce(1)
    written = Observation("delimited_rows")
    body = data_lines(df.observe(written, F.count(F.lit(1)).alias("rows"))).select(F.col("line").alias("value"))
    head.union(body).write.mode("overwrite").option("lineSep", LINE_END).text(path)
    return int(written.get["rows"])

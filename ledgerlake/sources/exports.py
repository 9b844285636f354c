"""Operational exports: delimited text with CRLF lines and a literal NULL.

Two shapes are in use. Result exports are comma-separated, UTF-8 with a
byte-order mark and no header. Pasted query results are tab-separated with a header line.
Rows are rendered with Spark's own CSV encoder (``to_csv``) and written as text, so quoting of fields that hold the
separator is standard CSV, and the first row of each task gets the mark or the header
(identified by its position within the task). An unquoted NULL is a null; the text NULL is written in quotes.

Quoted fields may hold line breaks, so a line is not always a record. A large file is still read by many tasks: each
counts the quotes in its part of the file, and a record starts where an even number of them lies before.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"
CRLF = "\r\n"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# Stands before the text NULL while a line is encoded or decoded.
MARK = "\ue000"

EXPORT_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "NULL",
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def truncate_to_millis(df: DataFrame) -> DataFrame:
    """Cut zone-less timestamps to millisecond precision, the export's resolution."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampNTZType):
            micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(f.name))
            cols.append(F.timestamp_add("MICROSECOND", -F.pmod(micros, F.lit(1000)), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_export(df: DataFrame, path: str, sep: str = ",", header: bool = False) -> None:
    """Write ``df`` as a delimited export; without a header, in the result-export shape with a byte-order mark."""
    cells = [F.when(F.col(f.name) == "NULL", MARK + "NULL").otherwise(F.col(f.name)).alias(f.name)
             if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields]
    line = F.regexp_replace(F.to_csv(F.struct(*cells), {**EXPORT_OPTIONS, "sep": sep}), _field(sep, MARK + "NULL"), '"NULL"')
    first_in_task = (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))) == 0
    opening = sep.join(df.columns) + CRLF if header else BOM
    text = F.concat(F.when(first_in_task, F.lit(opening)).otherwise(F.lit("")), line).alias("value")
    df.select(text).write.mode("errorifexists").option("lineSep", CRLF).text(path)


def _field(sep: str, text: str) -> str:
    """A pattern for ``text`` as a whole field. Quotes inside a quoted field are doubled, so it finds none in there."""
    return f"(?<=^|{re.escape(sep)}){text}(?={re.escape(sep)}|$)"


def export_records(spark: SparkSession, path: str) -> DataFrame:
    """``record``, with the line breaks inside it, and its ``place`` (from 1) in each ``file``."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value",
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    in_block = Window.partitionBy("file", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    seen = lines.withColumn("before", F.coalesce(F.sum("quotes").over(in_block), F.lit(0)))

    # Per part of a file: its quotes, and the lines that start a record if quotes before it are even, or odd.
    parts = seen.groupBy("file", "block").agg(F.sum("quotes").alias("quotes"), F.count_if(F.col("before") % 2 == 0).alias("even"),
                                              F.count_if(F.col("before") % 2 == 1).alias("odd"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    open_quotes = F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2
    parts = parts.withColumn("open", open_quotes).withColumn(
        "records", F.coalesce(F.sum(F.when(F.col("open") == 0, F.col("even")).otherwise(F.col("odd"))).over(earlier), F.lit(0)))

    starts = ((F.col("before") + F.col("open")) % 2 == 0).cast("long")
    placed = seen.join(parts.select("file", "block", "open", "records"), ["file", "block"]).withColumn(
        "place", F.col("records") + F.sum(starts).over(Window.partitionBy("file", "block").orderBy("line")))
    whole = (starts == 1) & (F.col("quotes") % 2 == 0)
    joined = placed.where(~whole).groupBy("file", "place").agg(
        F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("lines")).select(
        "file", "place", F.array_join("lines.value", "\n").alias("record"))
    return placed.where(whole).select("file", "place", F.col("value").alias("record")).unionByName(joined)


def read_export(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                header: bool = False, position: str | None = None) -> DataFrame:
    """Read a delimited export with ``schema``; a byte-order mark is ignored.

    Times may lack seconds or fractions of them. A value that does not fit its column's type stops the read.
    ``position`` names a column to add that sorts the rows as they stand in the export, file by file.
    """
    records = export_records(spark, path).where((F.col("place") > 1) if header else F.lit(True))
    record = F.regexp_replace(F.regexp_replace("record", "\r$", ""), f"^{BOM}", "")
    marked = F.regexp_replace(record, _field(sep, '"NULL"'), f'"{MARK}NULL"')
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    # The names of one export's files differ in their number alone, and a longer number is a later one.
    place = F.struct(F.length("file").alias("digits"), "file", "place")
    fields = records.where(record != "").select(place.alias("position"), F.from_csv(marked, texts.toDDL(), {
        **EXPORT_OPTIONS, "sep": sep, "mode": "FAILFAST", "maxCharsPerColumn": "-1"}).alias("row"))

    def typed(field: T.StructField) -> Column:
        value = F.col("row")[field.name]
        if isinstance(field.dataType, T.StringType):
            return F.when(value == MARK + "NULL", "NULL").otherwise(value).alias(field.name)
        cast = value.try_cast(field.dataType)
        bad = F.raise_error(F.concat(F.lit(f"{field.name} is no {field.dataType.simpleString()}: "), value)).cast(field.dataType)
        return F.when(value.isNotNull() & cast.isNull(), bad).otherwise(cast).alias(field.name)

    return fields.select(*[typed(f) for f in schema.fields], *([F.col("position").alias(position)] if position else []))

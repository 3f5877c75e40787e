"""CSV inputs with declared schemas, read back exactly as they were written.

Schemas are always given, never inferred: inference reads the data twice and
guesses types.  Columns bind to the schema by position.  The default parse
mode keeps going on bad fields (they become NULL) so that a later check can
quarantine the row; pass ``mode="FAILFAST"`` to stop instead.

Texts may hold commas, quotes and line breaks.  NULL is an empty field and an empty
text is a quoted one, so no text is taken for NULL.  Records end with a line feed.  Because a record may span lines,
each file is read by one task; many files of moderate size spread over a cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Timestamps keep their microseconds through a CSV round trip.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Quotes inside a text are doubled; backslashes mean nothing.
QUOTES = {"quote": '"', "escape": '"', "lineSep": "\n"}
# What the parser calls an empty field: a code point that Unicode keeps out of texts.
NO_VALUE = "\uffff"


def _reader(spark: SparkSession):
    return spark.read.options(**QUOTES, multiLine=True, nullValue=NO_VALUE, timestampNTZFormat=TIMESTAMP_FORMAT)


def csv_scan(spark: SparkSession, path: str, schema: StructType | str, mode: str = "PERMISSIVE") -> DataFrame:
    """CSV whose first line is a header."""
    return _reader(spark).csv(path, schema=schema, header=True, mode=mode)


def csv_scan_headerless(spark: SparkSession, path: str, schema: StructType | str, mode: str = "PERMISSIVE") -> DataFrame:
    """CSV in which every line is data."""
    return _reader(spark).csv(path, schema=schema, header=False, mode=mode)


def csv_scan_dates(spark: SparkSession, path: str, schema: StructType | str,
                   date_format: str = "dd-MMM-yyyy", header: bool = True,
                   mode: str = "PERMISSIVE") -> DataFrame:
    """CSV with date columns written in ``date_format`` (``05-Mar-2020``)."""
    return _reader(spark).csv(path, schema=schema, header=header, dateFormat=date_format, mode=mode)


def csv_records(spark: SparkSession, path: str, columns: Sequence[str], header: bool = True) -> DataFrame:
    """Every record with its fields as text, as ``record`` the characters that stand
    in the file, and as ``surplus`` the field behind the last of ``columns``.  Missing
    fields are NULL.

    The reader keeps the characters of records that it cannot read.  So it is asked to
    read the first field as a date of a form that no text has, and the fields are taken
    from what it kept."""
    records = _reader(spark).options(dateFormat=f"'{NO_VALUE}'", columnNameOfCorruptRecord="record") \
        .csv(path, schema="never date, record string", header=header, mode="PERMISSIVE") \
        .withColumn("record", F.when(F.col("never").isNull(), F.col("record"))).drop("never")
    fields = ", ".join(f"`{c}` string" for c in (*columns, "surplus"))
    parsed = F.from_csv("record", fields, QUOTES | {"nullValue": NO_VALUE})
    return records.withColumn("fields", parsed).select("*", "fields.*").drop("fields")


def csv_write(df: DataFrame, path: str, header: bool = True, date_format: str | None = None,
              partition_by: Sequence[str] = ()) -> None:
    """Write a table as CSV (a file per task, in a folder for each value of
    ``partition_by``)."""
    # The writer trims blanks by default; keep text exactly as stored.
    writer = df.write.mode("errorifexists").partitionBy(*partition_by).options(
        **QUOTES, header=header, timestampNTZFormat=TIMESTAMP_FORMAT, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    if date_format:
        writer = writer.option("dateFormat", date_format)
    writer.csv(path)

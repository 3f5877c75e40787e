"""LIBSVM input: ``label index:value index:value ...`` lines.

``libsvm_scan`` reads LIBSVM files with Spark's own reader.  ``parse_lines``
parses a table of text lines JVM-side with array functions, so malformed
lines can be quarantined instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def libsvm_scan(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Read LIBSVM files as ``(label double, features vector)``; the vectors are
    sparse.  An index above ``num_features`` fails the read, so no value is lost."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)


def parse_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``label``, ``indices`` (zero-based), ``values``, ``kind``
    ('point', 'skip' for empty and comment lines, 'malformed') and
    ``reason`` for malformed lines.

    A line is trimmed and split at runs of blanks; the first token is the
    label, the others ``index:value`` with a positive integer index and a
    decimal value.  Indices must be strictly ascending.  Each line is checked
    by one anchored regular expression and its parts are pulled out with
    ``regexp_extract_all``, all in generated JVM code."""
    t = F.trim(F.regexp_replace(F.col(line), r"[\t\r\n ]+", " "))
    label_text = F.regexp_extract(t, r"^(\S+)", 1)
    label_ok = label_text.rlike(f"^{DECIMAL}$")
    pairs_ok = t.rlike(f"^\\S+( [0-9]+:{DECIMAL})*$")
    idx = F.regexp_extract_all(t, F.lit(r" ([0-9]+):"), 1).try_cast("array<int>")
    vals = F.regexp_extract_all(t, F.lit(f":({DECIMAL})"), 1).cast("array<double>")
    positive = F.coalesce(F.array_min(idx) >= 1, F.lit(True)) & \
        (F.size(F.array_compact(idx)) == F.size(idx))
    ascending = (F.array_sort(idx) == idx) & (F.size(F.array_distinct(idx)) == F.size(idx))
    skip = (t == "") | t.startswith("#")
    reason = (F.when(skip, F.lit(None))
               .when(~label_ok, F.lit("bad_label"))
               .when(~pairs_ok, F.lit("bad_token"))
               .when(~positive, F.lit("bad_index"))
               .when(~ascending, F.lit("indices_not_ascending")))
    kind = F.when(skip, F.lit("skip")).when(reason.isNotNull(), F.lit("malformed")) \
            .otherwise(F.lit("point"))
    point = kind == "point"
    return df.select(
        "*",
        F.when(point, label_text.cast("double")).alias("label"),
        F.when(point, F.transform(idx, lambda i: i - 1)).alias("indices"),
        F.when(point, vals).alias("values"),
        kind.alias("kind"),
        reason.alias("reason"),
    )


def libsvm_text(label: Column, indices: Column, values: Column) -> Column:
    """A point with zero-based ``indices`` as a LIBSVM line."""
    pairs = F.zip_with(indices, values, lambda i, v: F.concat((i + 1).cast("string"), F.lit(":"), v.cast("string")))
    return F.concat_ws(" ", label.cast("string"), pairs)

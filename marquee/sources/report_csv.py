"""Report folders as headed CSV that read back unchanged.

Writer and reader share one set of options:

- double quotes are escaped by doubling them, so a value holding a quote and a
  comma survives;
- outer whitespace is kept on write (Spark trims it by default when writing);
- null is written as an unquoted empty field and the empty string as ``""``,
  so the two stay apart on read;
- records may span lines, since values can hold line breaks;
- timestamps are written with microseconds and an explicit offset.

Each write replaces the folder's old content. Output is written by every task in
parallel (one part file per partition) unless ``single_file`` is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "lineSep": "\n",
}

# Null is written as an unquoted empty field and the empty string as "".
# On read an unquoted empty field becomes this marker and then null, while a
# quoted empty field stays the empty string. (A text equal to the marker, two
# private-use characters around "null", would read back as null.)
NULL_MARKER = "\uE000null\uE000"

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def write_report_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a headed CSV folder at ``path``, replacing what was there."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``write_report_csv``, binding columns by header name.

    Columns are read as text and cast by name, so the file's column order does
    not matter.
    """
    raw = spark.read.options(**READ_OPTIONS).csv(path)
    by_lower = {c.lower(): c for c in raw.columns}
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif field.dataType.typeName() == "timestamp":
            cols.append(F.to_timestamp(F.col(src), TIMESTAMP_FORMAT).alias(field.name))
        else:
            cols.append(F.col(src).cast(field.dataType).alias(field.name))
    return raw.select(*cols)

"""Reports as headered CSV files that read back to the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def write_report_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Overwrite ``path`` with ``df`` as CSV: a header line, nulls as empty fields.

    Text is quoted where needed (doubled quotes inside) and never trimmed; an
    empty string is written as ``""`` so it stays distinct from null.  Reports
    are small, so by default they go to one file.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by :func:`write_report_csv` with its column types.

    An unquoted empty field reads as null and a quoted one as empty text: the
    reader's null marker is a character that never occurs in a field, which
    the parser reports for unquoted empty fields.
    """
    return (
        spark.read.schema(schema)
        .options(**_OPTIONS)
        .option("nullValue", "\u0000")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )

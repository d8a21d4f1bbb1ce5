"""CSV folders that read back exactly what was written.

Spark's CSV defaults lose information on a round trip: the writer trims
spaces and keeps only milliseconds of a timestamp, and backslash escaping
is ambiguous for text that contains backslashes.  These options keep
NULL apart from the empty string, keep NaN, padding, tabs, quotes,
commas, line breaks and non-ASCII text, and keep microseconds.

Line breaks inside text are written as ``\\n`` and ``\\r``, and a backslash as
``\\b``, so that every row is one line.  Spark can then cut a large file anywhere
and read its parts in many tasks; with quoted line breaks one task must read it all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "nanValue": "NaN",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

_WRITE = {
    **_COMMON,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
}

# On read, an unquoted empty field comes back as the parser's null marker and a
# quoted empty field as the empty string.  The marker must differ from the
# empty string, or both would read as NULL; a NUL character never occurs in text.
READ_NULL_MARKER = "\u0000"

_READ = {
    **_COMMON,
    "nullValue": READ_NULL_MARKER,
    "emptyValue": "",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


#: Character -> how it is written.  The backslash comes first on writing and last on reading.
_ESCAPES = [("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r")]


def _replace_in_text(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """``df`` with each pair's first string replaced by its second in all text columns, pair after pair."""
    def replaced(field: T.StructField):
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            for old, new in pairs:
                column = F.replace(column, F.lit(old), F.lit(new))
        return column.alias(field.name)

    return df.select(*map(replaced, df.schema))


def csv_write(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write ``df`` as a CSV folder with a header, one line for each row.

    An existing folder is an error unless ``replace`` is set, in which case
    it is replaced; set it only for a folder the caller's own job owns.
    In a table of one column, NULL and blank text make blank lines, which
    CSV readers skip.
    """
    lines = _replace_in_text(df, _ESCAPES)
    lines.write.mode("overwrite" if replace else "errorifexists").options(**_WRITE).csv(path)


def csv_read(spark: SparkSession, path: str, schema: T.StructType | None = None,
             quoted_breaks: bool = False) -> DataFrame:
    """Read a CSV folder with a header; with a declared schema nothing is inferred.

    It reads what ``csv_write`` wrote.  For files of other tools set ``quoted_breaks``:
    backslashes then stand for themselves and quoted text may span lines, but each file
    is read by a single task.
    """
    reader = spark.read.options(**_READ, multiLine=quoted_breaks)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    rows = reader.csv(path)
    return rows if quoted_breaks else _replace_in_text(rows, [(new, old) for old, new in reversed(_ESCAPES)])

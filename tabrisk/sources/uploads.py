"""Broker CSV uploads that arrive as one table row per text line.

Each file's lines form one CSV file whose first line is the header.  The
parser runs entirely in Spark SQL expressions, line by line, so no file
is ever gathered in one place:

- fields split at commas outside double quotes (a regex over the line);
- enclosing quotes are removed and doubled quotes unescaped; all other
  text, spaces included, is kept exactly;
- an empty field is NULL;
- a data line is valid when it has exactly the declared number of
  fields, every integer field is empty or an optional minus sign and
  digits within int range, and every double field is empty or a finite
  decimal number.

Invalid non-empty lines go to a quarantine table with a reason; empty
lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabrisk.columns import UPLOAD_RECORD_SCHEMA

# Stands for a comma between fields while the line is cut at its quotes.
FIELD_END = "\x00\x01"
INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
BYTE_ORDER_MARK = "﻿"


def split_csv_fields(line: Column) -> Column:
    """Array of unquoted field texts, NULL for empty fields.

    Cut at its double quotes, a line has its even-numbered parts outside
    quotes; only their commas end a field.
    """
    parts = F.transform(F.split(line, '"', -1), lambda part, i: F.when(
        i % 2 == 0, F.replace(part, F.lit(","), F.lit(FIELD_END))).otherwise(part))
    raw = F.split(F.array_join(parts, '"'), FIELD_END, -1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
        text = F.when(quoted, inner).otherwise(f)
        return F.when(text == "", F.lit(None).cast("string")).otherwise(text)

    return F.transform(raw, unquote)


def _field_check(value: Column, data_type: T.DataType) -> Column:
    """True when a field text is empty or parses as the declared type."""
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        ok = value.rlike(INTEGER_PATTERN) & value.try_cast(data_type).isNotNull()
    elif isinstance(data_type, (T.DoubleType, T.FloatType)):
        number = value.try_cast("double")
        ok = value.rlike(DECIMAL_PATTERN) & number.isNotNull() & (F.abs(number) < F.lit(float("inf")))
    else:
        ok = F.lit(True)
    return value.isNull() | ok


def header_matches(line: Column, schema: T.StructType = UPLOAD_RECORD_SCHEMA) -> Column:
    """The header names the schema's fields in order, ignoring case and a leading BOM."""
    expected = ",".join(f.name for f in schema.fields).lower()
    stripped = F.regexp_replace(line, "^" + BYTE_ORDER_MARK, "")
    return F.lower(stripped) == F.lit(expected)


def judge_upload_lines(lines: DataFrame, schema: T.StructType = UPLOAD_RECORD_SCHEMA,
                       file_col: str = "file_name", line_no_col: str = "line_no",
                       line_col: str = "line") -> DataFrame:
    """Every non-empty line with its verdict, in one pass.

    Columns: file_name, line_no, line, status ('valid', 'quarantine' or
    'header'), reason (NULL unless something is wrong: 'field_count' or
    'bad_value' for quarantined lines, 'header' for a header that names other fields) and the schema's typed fields (NULL unless valid).  Line 1
    of each file is its header.
    """
    n = len(schema.fields)
    fields = split_csv_fields(F.col(line_col))
    staged = lines.where(F.col(line_col) != "").select(file_col, line_no_col, line_col,
                                                       fields.alias("_f"))
    checks = [_field_check(F.col("_f")[i], f.dataType) for i, f in enumerate(schema.fields)]
    values_ok = checks[0]
    for c in checks[1:]:
        values_ok = values_ok & c
    is_header = F.col(line_no_col) == 1
    reason = (
        F.when(is_header, F.when(~header_matches(F.col(line_col), schema), F.lit("header")))
        .when(F.size("_f") != n, F.lit("field_count"))
        .when(~values_ok, F.lit("bad_value"))
    )
    status = (F.when(is_header, F.lit("header"))
              .when(F.col("reason").isNotNull(), F.lit("quarantine")).otherwise(F.lit("valid")))
    judged = staged.withColumn("reason", reason).withColumn("status", status)
    typed = [F.when(F.col("status") == "valid", F.col("_f")[i].cast(f.dataType)).alias(f.name)
             for i, f in enumerate(schema.fields)]
    return judged.select(file_col, line_no_col, line_col, "status", "reason", *typed)


def parse_upload_lines(lines: DataFrame, schema: T.StructType = UPLOAD_RECORD_SCHEMA,
                       file_col: str = "file_name", line_no_col: str = "line_no",
                       line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split upload lines into (valid typed rows, quarantined lines).

    Valid rows: file_name, line_no and the schema's typed fields.  The
    quarantine: file_name, line_no, line and reason.
    """
    judged = judge_upload_lines(lines, schema, file_col, line_no_col, line_col)
    valid = judged.where(F.col("status") == "valid").select(
        file_col, line_no_col, *[f.name for f in schema.fields])
    quarantine = judged.where(F.col("status") == "quarantine").select(
        file_col, line_no_col, line_col, "reason")
    return valid, quarantine

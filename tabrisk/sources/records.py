"""In-memory applicant records as a table, for scoring a handful of rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def records_source(spark: SparkSession, records: Iterable[Mapping | Sequence],
                   schema: T.StructType) -> DataFrame:
    """A DataFrame of small, driver-side records under a declared schema."""
    rows = []
    for r in records:
        if isinstance(r, Mapping):
            rows.append(tuple(r.get(f.name) for f in schema.fields))
        else:
            rows.append(tuple(r))
    return spark.createDataFrame(rows, schema)

"""A clean modelling table: usual spellings, possible values, recomputed age groups."""

from __future__ import annotations

import logging
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tabrisk.functions.derive import age_band
from tabrisk.plans.applicants import KEY, current_rows
from tabrisk.session import job_dir, stored

log = logging.getLogger(__name__)

#: Lowest and highest possible value of each numeric input.
POSSIBLE = {
    "age": (21, 64),
    "income": (15_000, 149_999),
    "loan_amount": (5_000, 79_999),
    "credit_utilization": (0.05, 0.95),
    "repayment_history": (0, 9),
    "num_existing_loans": (0, 5),
}
EMPLOYMENT_TYPES = ("Salaried", "Self-Employed", "Unemployed")
_SPACE_OR_DASH = r"[\p{IsWhite_Space}\p{Pd}]"


def _plain(text: Column) -> Column:
    """Without white space and dashes, A-Z in lower case; accents stay."""
    return F.translate(F.regexp_replace(text, _SPACE_OR_DASH, ""), string.ascii_uppercase, string.ascii_lowercase)


def clean_applicants(rows: DataFrame) -> DataFrame:
    """``rows`` with cleaned model inputs; impossible and unknown values become NULL."""
    ranged = rows.withColumns({c: F.when(F.col(c).between(*POSSIBLE[c]), F.col(c)) for c in NUMERIC_FEATURES})
    kind = F.coalesce(*[F.when(_plain(F.col("employment_type")) == _plain(F.lit(t)), F.lit(t)) for t in EMPLOYMENT_TYPES])
    return ranged.withColumns({"employment_type": kind, "age_group": age_band("age")})


def clean_applicant_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table of current applications and return it.

    A second table beside it tells, per column, how many values were
    ``changed`` into another one and how many ``became_null``.
    """
    inputs = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    rows = current_rows(spark, data_dir, [KEY, *inputs, "label"])
    both = stored(clean_applicants(rows.withColumns({f"_{c}": F.col(c) for c in inputs})))
    counts = []
    for c in inputs:
        counts += [F.count_if(F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_{c}"))).alias(f"{c}_changed"),
                   F.count_if(F.col(c).isNull() & F.col(f"_{c}").isNotNull()).alias(f"{c}_null")]
    seen = both.agg(*counts).first()
    out = job_dir(spark, "clean_applicants", data_dir)
    both.select(*rows.columns).write.mode("overwrite").parquet(f"{out}/table")
    report = [(c, seen[f"{c}_changed"], seen[f"{c}_null"]) for c in inputs]
    spark.createDataFrame(report, "column_name string, changed long, became_null long").coalesce(1).write.mode(
        "overwrite").parquet(f"{out}/report")
    for line in report:
        log.info("%s: %d changed, %d became NULL", *line)
    return spark.read.parquet(f"{out}/table")

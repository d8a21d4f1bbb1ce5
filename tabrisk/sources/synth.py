"""Synthetic applicant tables of any size, generated as a Spark job.

Every value is a function of (seed, column, applicant_id) through the
md5-based ``hash32``, so the same rows come out at any partitioning and
on any cluster size.  The distributions follow the scorecard's applicant
table: uniform integer ranges, a two-decimal utilization, a weighted
employment type, age bands, and a label that marks the upper half of a
latent score with Gaussian noise (Box-Muller from two uniforms).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.derive import age_band, latent_score
from tabrisk.functions.hashing import hash32
from tabrisk.operators.median import median_split

# Inclusive integer ranges of the numeric columns.
INTEGER_RANGES = {
    "age": (21, 64),
    "income": (15_000, 149_999),
    "loan_amount": (5_000, 79_999),
    "repayment_history": (0, 9),
    "num_existing_loans": (0, 5),
}
UTILIZATION_RANGE = (0.05, 0.95)
# Employment types with their shares.
EMPLOYMENT_SHARES = (("Salaried", 0.6), ("Self-Employed", 0.3), ("Unemployed", 0.1))
NOISE_SD = 0.3


def _uniform(seed: int, name: str) -> Column:
    """A uniform strictly inside (0, 1) from the hash of the applicant id."""
    return (hash32(f"{name}:{seed}", F.col("applicant_id")) + F.lit(0.5)) / F.lit(float(2**32))


def generate_applicants(spark: SparkSession, n: int = 2000, seed: int = 42,
                        partitions: int | None = None) -> DataFrame:
    """applicant_id plus the nine applicant columns, ``n`` rows."""
    ids = spark.range(0, n, numPartitions=partitions).withColumnRenamed("id", "applicant_id")
    cols = [F.col("applicant_id")]
    for name, (lo, hi) in INTEGER_RANGES.items():
        span = hi - lo + 1
        cols.append((F.lit(lo) + F.floor(_uniform(seed, name) * span)).cast("int").alias(name))
    lo, hi = UTILIZATION_RANGE
    cols.append(F.bround(F.lit(lo) + _uniform(seed, "util") * (hi - lo), 2).alias("credit_utilization"))
    u = _uniform(seed, "employment")
    cum, emp = 0.0, None
    for name, share in EMPLOYMENT_SHARES[:-1]:
        cum += share
        emp = F.when(u < cum, F.lit(name)) if emp is None else emp.when(u < cum, F.lit(name))
    cols.append(emp.otherwise(F.lit(EMPLOYMENT_SHARES[-1][0])).alias("employment_type"))
    noise = (F.lit(NOISE_SD) * F.sqrt(F.lit(-2.0) * F.log(_uniform(seed, "noise1")))
             * F.cos(F.lit(2 * math.pi) * _uniform(seed, "noise2")))
    cols.append(noise.alias("_noise"))
    base = ids.select(*cols).withColumn("age_group", age_band("age"))
    scored = base.withColumn("_score", latent_score() + F.col("_noise"))
    labelled = median_split(scored, "_score", "label")
    return labelled.select(
        "applicant_id", "age", "income", "loan_amount", "credit_utilization", "repayment_history",
        "num_existing_loans", "employment_type", "age_group", "label")

"""Derived applicant columns and small scalar rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Age bands: below 30 is Young, below 50 Middle, anything else Senior.
AGE_BAND_CUTS = (30, 50)
AGE_BAND_NAMES = ("Young", "Middle", "Senior")

# Points that the latent creditworthiness score gives per employment type;
# any other value, NULL included, gets the default.
EMPLOYMENT_POINTS = {"Salaried": 0.8, "Self-Employed": 0.2}
EMPLOYMENT_POINTS_DEFAULT = -1.0

# Weights of the latent creditworthiness score, per numeric input.
LATENT_WEIGHTS = {
    "income": 3e-5,
    "loan_amount": -5e-6,
    "credit_utilization": -1.5,
    "repayment_history": 0.4,
    "num_existing_loans": -0.3,
}

# AUC grading: strictly above 0.85 is excellent, strictly above 0.75 good.
AUC_GRADES = ((0.85, "excellent"), (0.75, "good"))
AUC_GRADE_DEFAULT = "needs tuning"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_band(age: Column | str, cuts: Sequence[float] = AGE_BAND_CUTS,
             names: Sequence[str] = AGE_BAND_NAMES) -> Column:
    """Name the band of a numeric value; a value equal to a cut belongs to the higher band.

    NULL gives NULL.  ``names`` has one more entry than ``cuts``.
    """
    if len(names) != len(cuts) + 1:
        raise ValueError("names needs exactly one more entry than cuts")
    value = _col(age)
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for cut, name in zip(cuts, names):
        expr = expr.when(value < cut, F.lit(name))
    return expr.otherwise(F.lit(names[-1]))


def category_points(category: Column | str, points: dict[str, float],
                    default: float) -> Column:
    """Map exact category strings to points; anything else, NULL included, gets ``default``."""
    value = _col(category)
    expr = None
    for name, pts in points.items():
        cond = value == F.lit(name)
        expr = F.when(cond, F.lit(float(pts))) if expr is None else expr.when(cond, F.lit(float(pts)))
    if expr is None:
        return F.lit(float(default))
    return expr.otherwise(F.lit(float(default)))


def employment_points(employment_type: Column | str = "employment_type") -> Column:
    """Salaried 0.8, Self-Employed 0.2, anything else -1.0 (exact match)."""
    return category_points(employment_type, EMPLOYMENT_POINTS, EMPLOYMENT_POINTS_DEFAULT)


def latent_score(weights: dict[str, float] | None = None,
                 points: Column | None = None) -> Column:
    """Weighted sum of numeric columns plus employment points, in double precision.

    A NULL input gives NULL and a NaN input NaN, as plain arithmetic does.
    """
    weights = LATENT_WEIGHTS if weights is None else weights
    total = None
    for name, w in weights.items():
        term = F.lit(float(w)) * F.col(name).cast("double")
        total = term if total is None else total + term
    extra = employment_points() if points is None else points
    return extra if total is None else total + extra


def auc_grade(auc: Column | str) -> Column:
    """'excellent' above 0.85, 'good' above 0.75, else 'needs tuning'; NULL stays NULL."""
    value = _col(auc)
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for bound, name in AUC_GRADES:
        expr = expr.when(value > bound, F.lit(name))
    return expr.otherwise(F.lit(AUC_GRADE_DEFAULT))


def positive_probability(probability: Column | str = "probability") -> Column:
    """P(label = 1), the second element of a probability array; NULL if it has none."""
    return F.try_element_at(_col(probability), F.lit(2))


def is_missing(name: str, data_type: T.DataType) -> Column:
    """NULL, or NaN for floating-point columns."""
    c = F.col(name)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def utc_day(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of an instant's calendar month in UTC, as a date."""
    return F.trunc(utc_day(ts), "month")

"""Column expressions: pure, JVM-side, usable inside any select."""

from tabrisk.functions.derive import (
    age_band,
    auc_grade,
    category_points,
    employment_points,
    is_missing,
    latent_score,
    positive_probability,
    utc_day,
    utc_month,
)
from tabrisk.functions.hashing import fold_of, hash32, in_training_split

__all__ = [
    "age_band",
    "auc_grade",
    "category_points",
    "employment_points",
    "fold_of",
    "hash32",
    "in_training_split",
    "is_missing",
    "latent_score",
    "positive_probability",
    "utc_day",
    "utc_month",
]

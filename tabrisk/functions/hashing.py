"""Repeatable pseudo-random assignment from a key.

``hash32(salt, key)`` is the integer value of the first eight hex digits
of ``md5(salt || ':' || key)``.  It depends only on the key, so a split
or fold assignment is the same on every run, partitioning and engine,
and each purpose gets its own salt so that splits and folds are
independent of one another.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SALT = "split"
FOLD_SALT = "fold"


def _as_column(key: Column | str) -> Column:
    return F.col(key) if isinstance(key, str) else key


def hash32(salt: str, key: Column | str) -> Column:
    """Unsigned 32-bit hash of ``salt:key`` as a bigint in 0 .. 2^32 - 1."""
    text = F.concat(F.lit(salt + ":"), _as_column(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def in_training_split(key: Column | str, train_percent: int = 75, salt: str = SPLIT_SALT) -> Column:
    """True for keys whose hash falls in the first ``train_percent`` of 100 slots."""
    return (hash32(salt, key) % 100) < train_percent


def fold_of(key: Column | str, folds: int = 3, salt: str = FOLD_SALT) -> Column:
    """Cross-validation fold 0 .. folds-1 of a key, as an int."""
    return (hash32(salt, key) % folds).cast("int")

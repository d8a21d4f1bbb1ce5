"""Grid search with k-fold cross-validation of the whole pipeline.

For each fold the whole model is refitted on the rows outside it: codes,
scaling and regression.  The fits of all folds and settings advance together,
one scan of the rows per step (``operators.regressions``), and the held-out
scores of all of them are ranked in a single job that yields the exact AUC per
(setting, fold).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabrisk.operators.curves import exact_auc
from tabrisk.operators.model import ModelSpec
from tabrisk.operators.regressions import fit_sets, modelling_sets, score_sets

# Regularisation strengths and iteration caps searched; max_iter varies fastest.
REG_PARAMS = (0.001, 0.01, 0.1)
MAX_ITERS = (50, 100)


def param_grid(reg_params: Sequence[float] = REG_PARAMS,
               max_iters: Sequence[int] = MAX_ITERS) -> list[tuple[float, int]]:
    """(reg_param, max_iter) settings, index 0 first, max_iter varying fastest."""
    return [(float(r), int(m)) for r in reg_params for m in max_iters]


def cross_validate(spark: SparkSession, rows: DataFrame, spec: ModelSpec,
                   grid: Sequence[tuple[float, int]], fold_col: str = "fold", folds: int = 3) -> DataFrame:
    """One row per (param_index, fold): reg_param, max_iter, train_rows, eval_rows, auc.

    ``rows`` must already exclude rows the model would drop, so that the
    counts are the rows each fit and evaluation really used.  Settings that differ
    only in a cap they never reach share one fit and its scores.
    """
    each = rows.withColumn("set", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    table = modelling_sets(each.withColumn("is_train", F.col("set") != F.col(fold_col)), spec)
    regs = sorted({reg for reg, _ in grid})
    fits = {(fit.set, fit.reg_param): fit for fit in fit_sets(table, regs, max(cap for _, cap in grid), spec.label)}
    models, settings = {}, []
    for i, (reg, cap) in enumerate(grid):
        for fold in range(folds):
            fit = fits.get((fold, reg))
            if fit:
                key = fold, reg, min(cap, len(fit.path) - 1)
                number, *_ = models.setdefault(key, (len(models), fold, fit.weights(cap)))
                settings.append((i, fold, reg, cap, number))
    auc = exact_auc(score_sets(table, list(models.values()), [spec.label]), ["model"], "prob_good", spec.label)
    sizes = table.groupBy(F.col("set").alias("fold")).agg(
        F.count_if("is_train").alias("train_rows"), F.count_if(~F.col("is_train")).alias("eval_rows"))
    named = spark.createDataFrame(settings, "param_index int, fold int, reg_param double, max_iter int, model int")
    return named.join(auc, "model").join(sizes, "fold").select(
        "param_index", "fold", "reg_param", "max_iter", "train_rows", "eval_rows", "auc")


def summarise_grid(fold_auc: DataFrame) -> DataFrame:
    """Mean AUC per setting and the best one (highest mean, lowest index on ties)."""
    # Summed in fold order, so that equal settings get equal means to the last digit.
    folds = F.array_sort(F.collect_list(F.when(F.col("auc").isNotNull(), F.struct("fold", "auc"))))
    means = fold_auc.groupBy("param_index", "reg_param", "max_iter").agg(folds.alias("folds")).withColumn(
        "mean_auc", F.try_divide(F.aggregate("folds", F.lit(0.0), lambda total, f: total + f["auc"]), F.size("folds")))
    # One row per grid setting: a handful of rows, so one ordered window is fine.
    best = Window.orderBy(F.col("mean_auc").desc_nulls_last(), F.col("param_index").asc())
    return means.select(
        "param_index", "reg_param", "max_iter", "mean_auc",
        (F.row_number().over(best) == 1).alias("is_best"),
    )

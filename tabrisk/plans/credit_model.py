"""Training, scoring and evaluating the credit model on the application feed.

Modelling rows are the labelled current applications.  A key's split
(75% train, 25% test) and fold (one of three) come from a hash of its
application_id, so they never depend on partitioning or run order.

Each job prepares its modelling rows once and stores them in the session's
shared folder, so that its fits and scores neither repeat the latest-version
reduction of the feed nor depend on a long lineage.  Training saves the fitted
model there; jobs that score load the newest one.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabrisk.columns import NUMERIC_FEATURES
from tabrisk.functions.derive import auc_grade, is_missing
from tabrisk.functions.hashing import fold_of, in_training_split
from tabrisk.operators.classification import confusion_matrix
from tabrisk.operators.codes import category_codes, with_codes
from tabrisk.operators.curves import exact_auc, roc_curve, score_histogram
from tabrisk.operators.model import (
    ModelSpec,
    assembled_features,
    coefficient_table,
    feature_importance,
    fit_features,
    fit_pipeline,
    scale_factor_table,
    score,
)
from tabrisk.operators.summary import scored_summary
from tabrisk.operators.tuning import cross_validate, param_grid, summarise_grid
from tabrisk.plans.applicants import KEY, current_rows
from tabrisk.session import job_dir, stored
from tabrisk.sources.models import model_load, model_save, newest_version, save_version
from tabrisk.sources.tables import read_table

log = logging.getLogger(__name__)

SPEC = ModelSpec()
MODEL_INPUTS = [*NUMERIC_FEATURES, "employment_type", "age_group"]

def with_assignment(df: DataFrame, key: str = KEY) -> DataFrame:
    """Add is_train (75% of keys) and fold (0..2) from hashes of ``key``."""
    return df.withColumn("is_train", in_training_split(key)).withColumn("fold", fold_of(key))


def train_test_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_rows(spark, data_dir, [KEY])
    return with_assignment(cur).select(KEY, "is_train", "fold")


def modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled current applications with is_train and fold, as the feed has them now."""
    cur = current_rows(spark, data_dir, [KEY, *MODEL_INPUTS, "label"])
    return stored(with_assignment(cur.where(F.col("label").isNotNull())))


def training_rows(rows: DataFrame) -> DataFrame:
    return rows.where("is_train")


def holdout_rows(rows: DataFrame) -> DataFrame:
    return rows.where("not is_train")


def model_path(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, "credit_model", data_dir)


def trained_model(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> PipelineModel:
    """Fit the credit model on the training rows and save it for the jobs that score.

    ``rows`` are modelling rows that the caller has prepared already.
    """
    rows = modelling_rows(spark, data_dir) if rows is None else rows
    model = fit_pipeline(training_rows(rows), SPEC)
    save_version(spark, model, model_path(spark, data_dir))
    return model


def train_credit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit codes, scaling and the classifier on training rows, save the model,
    and report coefficients (per standard deviation) and the intercept."""
    return coefficient_table(spark, trained_model(spark, data_dir), SPEC)


def saved_model(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> PipelineModel:
    """The model that ``train_credit_model`` saved, in this application or an earlier one.

    It is fitted first only where none has been saved yet.
    """
    folder = model_path(spark, data_dir)
    if newest_version(spark, folder) is None:
        trained_model(spark, data_dir, rows)
    return model_load(newest_version(spark, folder))


def score_holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = modelling_rows(spark, data_dir)
    return score(saved_model(spark, data_dir, rows), holdout_rows(rows), keep=(KEY, "label"))


def holdout_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_curve(score_holdout_rows(spark, data_dir), [], "prob_good").select(
        "point_index", "threshold", "fpr", "tpr")


def holdout_score_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    return score_histogram(score_holdout_rows(spark, data_dir), ["label"], "prob_good", bins)


def holdout_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_matrix(score_holdout_rows(spark, data_dir))


def evaluate_scored(scored: DataFrame, feature_count: int) -> DataFrame:
    """metric, value, grade: auc (graded), accuracy, weighted precision, recall, F1,
    test_rows and feature_count, from one scored table."""
    wide = scored_summary(scored, [], "prob_good")
    names = ["auc", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1"]
    def entry(metric: str, value, grade=None):
        return F.struct(F.lit(metric).alias("metric"), value.cast("double").alias("value"),
                        (grade if grade is not None else F.lit(None).cast("string")).alias("grade"))

    rows = [entry(n, F.col(n), auc_grade(F.col("auc")) if n == "auc" else None) for n in names]
    rows.append(entry("test_rows", F.col("n_rows")))
    rows.append(entry("feature_count", F.lit(float(feature_count))))
    return wide.select(F.inline(F.array(*rows)))


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate_scored(score_holdout_rows(spark, data_dir), len(SPEC.features))


def feature_importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_importance(train_credit_model(spark, data_dir))


def model_reload_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test rows with the fitted and the reloaded model and count differences."""
    rows = modelling_rows(spark, data_dir)
    test = holdout_rows(rows)
    a = score(trained_model(spark, data_dir, rows), test, keep=(KEY,))
    b = score(saved_model(spark, data_dir), test, keep=(KEY,)).select(
        F.col(KEY).alias("_k"), F.col("prob_good").alias("_p"), F.col("prediction").alias("_y"))
    both = a.join(b, a[KEY] == b["_k"], "full_outer")
    differs = (~F.col("prob_good").eqNullSafe(F.col("_p"))) | (~F.col("prediction").eqNullSafe(F.col("_y")))
    return both.agg(
        F.count(F.lit(1)).cast("bigint").alias("scored_rows"),
        F.count_if(differs).cast("bigint").alias("differing_rows"),
    )


def _training_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = with_assignment(current_rows(spark, data_dir, [KEY, *SPEC.categorical, "label"]))
    return category_codes(rows.where("label is not null and is_train"), SPEC.categorical)


def category_index_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every spelling among the training rows, most frequent first."""
    return _training_codes(spark, data_dir).select("column_name", "category", "count", "code")


def feature_scale_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training deviation of each model input."""
    features = fit_features(training_rows(modelling_rows(spark, data_dir)), SPEC)
    return scale_factor_table(spark, features, SPEC)


def feature_vector_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current application with all numeric inputs present, as 8 ordered doubles."""
    features = fit_features(training_rows(modelling_rows(spark, data_dir)), SPEC)
    cur = current_rows(spark, data_dir, [KEY, *MODEL_INPUTS, "label"])
    return assembled_features(features, cur, keep=(KEY, "label")).select(KEY, "features", "label")


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled current applications scaled by the training deviations, with their split."""
    rows = modelling_rows(spark, data_dir)
    features = fit_features(training_rows(rows), SPEC)
    out = assembled_features(features, rows, keep=(KEY, "is_train"), scaled=True)
    return out.select(KEY, F.when(F.col("is_train"), "train").otherwise("test").alias("split"),
                      F.col("features").alias("scaled"))


# --- new applicants -------------------------------------------------------

def score_requests_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """score_requests with duplicate deliveries collapsed (equal ids are identical rows)."""
    req = read_table(spark, data_dir, "score_requests")
    cols = ["request_id", "requested_at", "channel", *MODEL_INPUTS]
    return req.select(*cols).distinct()


def request_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training codes of each request's employment type and age group."""
    req = score_requests_table(spark, data_dir).select("request_id", *SPEC.categorical)
    coded = with_codes(req, stored(_training_codes(spark, data_dir)), dict(zip(SPEC.categorical, SPEC.coded)))
    return coded.select("request_id", "employment_type", F.col(SPEC.coded[0]).alias("employment_code"),
                        "age_group", F.col(SPEC.coded[1]).alias("age_group_code"))


def unscorable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests the model would drop, with the names of their missing numeric inputs."""
    req = score_requests_table(spark, data_dir)
    types = {f.name: f.dataType for f in req.schema.fields}
    flags = F.array(*[F.when(is_missing(c, types[c]), F.lit(c)) for c in NUMERIC_FEATURES])
    named = req.select("request_id", "requested_at",
                       F.filter(flags, lambda x: x.isNotNull()).alias("missing_columns"))
    return named.where(F.size("missing_columns") > 0)


def score_new_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct request with the saved model, write the scores, return them.

    Also writes a one-row summary next to the scores -- requests, scored,
    unscored -- and logs it, so the rows the model silently drops are
    reported.
    """
    model = saved_model(spark, data_dir)
    requests = score_requests_table(spark, data_dir)
    scored = score(model, requests, keep=("request_id", "requested_at"))
    out = job_dir(spark, "scored_requests", data_dir)
    scored.write.mode("overwrite").parquet(f"{out}/scores")
    result = spark.read.parquet(f"{out}/scores")
    summary = requests.agg(F.count(F.lit(1)).alias("requests")).crossJoin(
        result.agg(F.count(F.lit(1)).alias("scored"))).withColumn(
        "unscored", F.col("requests") - F.col("scored"))
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    row = spark.read.parquet(f"{out}/summary").first()
    log.info("scored %d of %d requests; %d left unscored", row["scored"], row["requests"],
             row["unscored"])
    return result


def unscored_request_count(spark: SparkSession, data_dir: str) -> int:
    """How many distinct requests the model leaves unscored."""
    return unscorable_requests(spark, data_dir).count()


def scored_requests_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: requests, unscored, mean probability and approval share of the scored."""
    req = score_requests_table(spark, data_dir)
    types = {f.name: f.dataType for f in req.schema.fields}
    missing = reduce(lambda a, b: a | b, [is_missing(c, types[c]) for c in NUMERIC_FEATURES])
    counts = req.groupBy("channel").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(missing).alias("unscored"))
    scored = score(saved_model(spark, data_dir), req, keep=("channel",))
    means = scored.groupBy("channel").agg(
        F.avg("prob_good").alias("mean_prob_good"),
        F.avg((F.col("prediction") == 1.0).cast("double")).alias("approval_rate"))
    return counts.join(means, "channel", "left").select(
        "channel", "requests", "unscored", "mean_prob_good", "approval_rate")


# --- tuning ---------------------------------------------------------------

def complete_training_rows(rows: DataFrame) -> DataFrame:
    """The training rows that the model keeps: no numeric input is missing."""
    types = {f.name: f.dataType for f in rows.schema.fields}
    missing = reduce(lambda a, b: a | b, [is_missing(c, types[c]) for c in NUMERIC_FEATURES])
    return training_rows(rows).where(~missing)


def _fold_auc(spark: SparkSession, rows: DataFrame) -> DataFrame:
    return stored(cross_validate(spark, complete_training_rows(rows), SPEC, param_grid()))


def cross_validation_fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact held-out AUC of every grid setting on every fold."""
    return _fold_auc(spark, modelling_rows(spark, data_dir))


def tuned_model_path(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, "tuned_model", data_dir)


def _tested_winner(rows: DataFrame, best: Row) -> tuple[PipelineModel, DataFrame]:
    """The winning setting fitted on all training rows, and its ``n_rows`` and ``auc`` on the test rows."""
    spec = SPEC.with_params(reg_param=float(best["reg_param"]), max_iter=int(best["max_iter"]))
    model = fit_pipeline(training_rows(rows), spec)
    return model, exact_auc(score(model, holdout_rows(rows), keep=("label",)), [], "prob_good")


def tune_credit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fold AUC per grid setting, with the winner marked.

    The winner is refitted on all training rows, tested on the held-out ones
    (the AUC is logged) and saved beside the credit model.
    """
    rows = modelling_rows(spark, data_dir)
    grid = stored(summarise_grid(_fold_auc(spark, rows)))
    best = grid.where("is_best").first()
    if best is not None:
        model, tested = _tested_winner(rows, best)
        model_save(model, tuned_model_path(spark, data_dir), overwrite=True)
        result = tested.first()
        log.info("setting %d wins; test AUC %s", best["param_index"], result and result["auc"])
    return grid


def tuned_holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the best setting on all training rows and take its exact test AUC."""
    rows = modelling_rows(spark, data_dir)
    best = summarise_grid(_fold_auc(spark, rows)).where("is_best").first()
    _, tested = _tested_winner(rows, best)
    return tested.select(
        F.lit(int(best["param_index"])).alias("param_index"),
        F.lit(float(best["reg_param"])).alias("reg_param"),
        F.lit(int(best["max_iter"])).alias("max_iter"),
        F.col("n_rows").alias("test_rows"),
        F.col("auc").alias("test_auc"),
    )


# --- evaluation report ----------------------------------------------------

REPORT_TABLES = ("roc_points", "coefficient_ranking", "confusion_matrix",
                 "score_histogram", "metric_summary")


def model_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report tables of the trained model under the shared folder and
    return an index of them: table, path, rows."""
    base = job_dir(spark, "evaluation_report", data_dir)
    tables = {
        "roc_points": holdout_roc_curve(spark, data_dir),
        "coefficient_ranking": feature_importance_ranking(spark, data_dir),
        "confusion_matrix": holdout_confusion_matrix(spark, data_dir),
        "score_histogram": holdout_score_histogram(spark, data_dir),
        "metric_summary": evaluate_holdout(spark, data_dir),
    }
    written = []
    for name in REPORT_TABLES:
        path = f"{base}/{name}"
        tables[name].write.mode("overwrite").parquet(path)
        written.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(path).alias("path"), "rows"))
    return reduce(DataFrame.unionByName, written)


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric input: mean and sample deviation over the training rows and over the
    distinct new requests, and the standardised mean difference
    ``(mean_requests - mean_training) / std_training`` -- a quick check that new
    applicants resemble the rows the model learned from.  NULL and NaN values are left out.
    """
    train = training_rows(modelling_rows(spark, data_dir)).select(*NUMERIC_FEATURES).withColumn("source", F.lit("training"))
    req = score_requests_table(spark, data_dir).select(*NUMERIC_FEATURES).withColumn(
        "source", F.lit("requests"))
    both = train.unionByName(req)

    def valid(c: str):
        v = F.col(c).cast("double")
        return F.when(v.isNotNull() & ~F.isnan(v), v)

    aggs = []
    for c in NUMERIC_FEATURES:
        for src in ("training", "requests"):
            x = F.when(F.col("source") == src, valid(c))
            aggs += [F.avg(x).alias(f"{c}__{src}__mean"), F.stddev_samp(x).alias(f"{c}__{src}__std")]
    wide = both.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"{c}__training__mean").alias("training_mean"),
            F.col(f"{c}__training__std").alias("training_std"),
            F.col(f"{c}__requests__mean").alias("requests_mean"),
            F.col(f"{c}__requests__std").alias("requests_std"),
            F.try_divide(F.col(f"{c}__requests__mean") - F.col(f"{c}__training__mean"),
                         F.col(f"{c}__training__std")).alias("mean_shift"),
        )
        for c in NUMERIC_FEATURES
    ])
    return wide.select(F.inline(rows))

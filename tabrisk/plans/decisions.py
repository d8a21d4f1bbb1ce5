"""Jobs over the decision log: the scored table that production models wrote.

*Scored rows* are the distinct logged decisions (a row logged twice
counts once) with a known outcome and a probability.  ``p`` is P(good),
the second probability element, and ``m`` the margin, the second
raw-prediction element.  Rankings use ``p``: it is a strictly increasing
function of ``m``, so both give the same AUC, and ``p`` is present on
every scored row even where the raw prediction was not logged.  Each job projects only the columns it needs
before the de-duplicating shuffle.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.derive import auc_grade, positive_probability, utc_day, utc_month
from tabrisk.operators.classification import (
    classification_metrics,
    confusion_counts,
    confusion_matrix,
)
from tabrisk.operators.curves import (
    binned_auc,
    curve_auc,
    exact_auc,
    roc_curve,
    score_histogram,
)
from tabrisk.operators.profile import ordered_preview
from tabrisk.operators.summary import scored_summary
from tabrisk.plans.applicants import current_rows
from tabrisk.session import stored
from tabrisk.sources.tables import read_table

VERSION = "model_version"
CHALLENGER_START = datetime(2025, 7, 1, tzinfo=timezone.utc)
CHAMPION = "v1.4"


def decision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "decisions")


def scored_decisions(spark: SparkSession, data_dir: str, need_prediction: bool = False,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct decisions with a known label and a probability: id, version, label, p, m,
    prediction, plus ``extra`` columns."""
    log = decision_log(spark, data_dir)
    cond = F.col("label").isNotNull() & F.col("probability").isNotNull()
    if need_prediction:
        cond = cond & F.col("prediction").isNotNull()
    return (
        log.where(cond)
        .select("decision_id", VERSION, "label",
                positive_probability("probability").alias("p"),
                F.try_element_at("raw_prediction", F.lit(2)).alias("m"),
                "prediction", *extra)
        # A probability array without a second element cannot be ranked.
        .where(F.col("p").isNotNull())
        .distinct()
    )


def decision_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_auc(scored_decisions(spark, data_dir), [VERSION], "p")


def decision_auc_binned(spark: SparkSession, data_dir: str, num_bins: int = 1000) -> DataFrame:
    return binned_auc(scored_decisions(spark, data_dir), [VERSION], "p", num_bins=num_bins)


def decision_auc_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    auc = decision_auc(spark, data_dir)
    return auc.select(VERSION, "auc", auc_grade("auc").alias("grade"))


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification_metrics(scored_decisions(spark, data_dir, need_prediction=True), [VERSION])


def decision_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics(spark, data_dir).select(VERSION, "n_rows", "correct", "accuracy")


def decision_weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics(spark, data_dir).select(VERSION, "n_rows", "weighted_precision")


def decision_weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics(spark, data_dir).select(VERSION, "n_rows", "weighted_recall")


def decision_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics(spark, data_dir).select(VERSION, "n_rows", "weighted_f1")


def _predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    log = decision_log(spark, data_dir)
    return (log.where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
            .select("decision_id", VERSION, "label", "prediction").distinct())


def decision_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_counts(_predicted(spark, data_dir), [VERSION])


def decision_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_matrix(_predicted(spark, data_dir), [VERSION])


def decision_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long table (model_version, metric, value): auc, threshold metrics and n_rows."""
    wide = scored_summary(scored_decisions(spark, data_dir), [VERSION], "p")
    names = ["auc", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "n_rows"]
    rows = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value"))
                     for n in names])
    return wide.select(VERSION, F.inline(rows))


def decision_positive_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    log = decision_log(spark, data_dir)
    return (log.where(F.col("probability").isNotNull())
            .select("decision_id", VERSION, positive_probability("probability").alias("prob_good"),
                    "prediction")
            .distinct())


def decisions_of_class(spark: SparkSession, data_dir: str, v: int = 1) -> DataFrame:
    """Every logged row (duplicates kept) whose outcome equals ``v``."""
    return decision_log(spark, data_dir).where(F.col("label") == F.lit(v))


def decision_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    log = decision_log(spark, data_dir).select(
        "decision_id", VERSION, "label", "prediction",
        positive_probability("probability").alias("prob_good"))
    return ordered_preview(log, ["decision_id"], n)


def decision_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_curve(scored_decisions(spark, data_dir), [VERSION], "p")


def decision_curve_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return curve_auc(decision_roc_curve(spark, data_dir), [VERSION])


def decision_score_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    return score_histogram(scored_decisions(spark, data_dir), [VERSION, "label"], "p", bins)


def monthly_auc_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scored_decisions(spark, data_dir, extra=("decided_at",))
    scored = scored.withColumn("month", utc_month("decided_at"))
    return exact_auc(scored, [VERSION, "month"], "p")


def _with_application(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    """Scored decisions joined to their current application's ``cols``."""
    scored = scored_decisions(spark, data_dir, extra=("application_id",))
    apps = current_rows(spark, data_dir, ["application_id", *cols])
    return scored.join(apps, "application_id", "inner")


def auc_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = _with_application(spark, data_dir, ["channel"])
    return exact_auc(joined, [VERSION, "channel"], "p")


def auc_by_broker_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker tier of each decision's current application; 'direct' without a broker,
    'unknown' for brokers missing from the broker table."""
    joined = _with_application(spark, data_dir, ["broker_id"])
    brokers = read_table(spark, data_dir, "brokers").select("broker_id", "tier")
    tiered = joined.join(brokers, "broker_id", "left").withColumn(
        "tier",
        F.when(F.col("broker_id").isNull(), F.lit("direct"))
        .when(F.col("tier").isNull(), F.lit("unknown"))
        .otherwise(F.col("tier")),
    )
    auc = exact_auc(tiered, [VERSION, "tier"], "p")
    return auc.select(VERSION, "tier", "n_rows", "positives",
                      (F.col("positives") / F.col("n_rows")).alias("good_rate"), "auc")


def champion_challenger_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions side by side on decisions since the challenger went live."""
    scored = scored_decisions(spark, data_dir, need_prediction=True, extra=("decided_at",))
    window = scored.where(F.col("decided_at") >= F.lit(CHALLENGER_START))
    # One row per version, used twice.
    per_version = stored(scored_summary(window, [VERSION], "p").select(VERSION, "n_rows", "auc", "accuracy", "approval_rate"))
    champion = per_version.where(F.col(VERSION) == CHAMPION).select(F.col("auc").alias("_champ"))
    return (
        per_version.join(champion, F.lit(True), "left")
        .select(VERSION, "n_rows", "auc", "accuracy", "approval_rate",
                (F.col("auc") - F.col("_champ")).alias("auc_gap"))
    )


def decision_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the streaming decision monitor: counts per version, day, label, prediction."""
    log = decision_log(spark, data_dir)
    rows = (log.where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
            .select("decision_id", VERSION, "decided_at", "label", "prediction").distinct())
    return (rows.withColumn("day", utc_day("decided_at"))
            .groupBy(VERSION, "day", "label", "prediction")
            .agg(F.count(F.lit(1)).alias("count")))


# --- model monitoring ------------------------------------------------------

PROBABILITY_BANDS = 10
STABILITY_FLOOR = 1e-4


def probability_band(p: str = "p", bands: int = PROBABILITY_BANDS):
    """Equal-width band 0 .. bands-1 of a probability; 1.0 falls in the last band."""
    return F.least(F.floor(F.col(p) * F.lit(float(bands))).cast("int"), F.lit(bands - 1))


def decision_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version and probability band: rows, mean predicted P(good), observed good
    rate and their gap -- how well the logged probabilities match outcomes."""
    scored = scored_decisions(spark, data_dir).withColumn("band", probability_band())
    out = scored.groupBy(VERSION, "band").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("p").alias("mean_prob_good"),
        F.avg(F.col("label").cast("double")).alias("good_rate"),
    )
    width = 1.0 / PROBABILITY_BANDS
    return out.select(
        VERSION, "band",
        (F.col("band") * F.lit(width)).alias("band_lower"),
        ((F.col("band") + 1) * F.lit(width)).alias("band_upper"),
        "n_rows", "mean_prob_good", "good_rate",
        (F.col("good_rate") - F.col("mean_prob_good")).alias("gap"),
    )


def score_stability_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of P(good) per model version and month.

    Each month's share of decisions per probability band is compared with
    the version's first month: ``sum((s - s0) * ln(s / s0))``, shares floored
    at 1e-4 so empty bands stay finite.  Every logged decision with a
    probability counts once, known outcome or not.
    """
    log = decision_log(spark, data_dir)
    rows = (log.where(F.col("probability").isNotNull())
            .select("decision_id", VERSION, "decided_at",
                    positive_probability("probability").alias("p"))
            .distinct()
            .select(VERSION, utc_month("decided_at").alias("month"), probability_band().alias("band")))
    counts = rows.groupBy(VERSION, "month", "band").agg(F.count(F.lit(1)).alias("n"))
    months = counts.groupBy(VERSION, "month").agg(F.sum("n").alias("n_rows"))
    grid = months.select(VERSION, "month", "n_rows",
                         F.explode(F.sequence(F.lit(0), F.lit(PROBABILITY_BANDS - 1))).alias("band"))
    shares = (grid.join(counts, [VERSION, "month", "band"], "left")
              .select(VERSION, "month", "band", "n_rows",
                      F.greatest(F.coalesce(F.col("n"), F.lit(0)) / F.col("n_rows"),
                                 F.lit(STABILITY_FLOOR)).alias("share")))
    first = months.groupBy(VERSION).agg(F.min("month").alias("month"))
    base = shares.join(first, [VERSION, "month"]).select(
        VERSION, "band", F.col("share").alias("base_share"))
    psi_terms = shares.join(base, [VERSION, "band"]).withColumn(
        "term", (F.col("share") - F.col("base_share")) * F.log(F.col("share") / F.col("base_share")))
    return psi_terms.groupBy(VERSION, "month", "n_rows").agg(F.sum("term").alias("psi")).select(
        VERSION, "month", F.col("n_rows").cast("bigint").alias("n_rows"), "psi")

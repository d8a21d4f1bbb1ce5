"""Audits of the models: fairness, impact of a replacement, reasons, back-tests, input strength."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabrisk.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tabrisk.functions.derive import age_band, is_missing, utc_day
from tabrisk.operators.curves import exact_auc
from tabrisk.operators.model import score
from tabrisk.operators.prefix import running_totals
from tabrisk.operators.regressions import fit_sets, modelling_sets, score_sets, set_sizes
from tabrisk.plans.applicants import KEY, application_feed, current_rows
from tabrisk.plans.credit_model import MODEL_INPUTS, SPEC, saved_model, score_requests_table, with_assignment
from tabrisk.plans.decisions import decision_log
from tabrisk.session import job_dir, stored
from tabrisk.sources.tables import read_table

INFORMATION_BINS = 10


def _predicted_decisions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct logged decisions that have a prediction."""
    rows = decision_log(spark, data_dir).where("prediction is not null")
    return rows.select("decision_id", KEY, "model_version", "prediction", *columns).distinct()


def approval_fairness_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version and age band: approval rate, its ratio to the best-treated band's,
    and how many good payers were approved."""
    ages = current_rows(spark, data_dir, [KEY, "age"]).where("age is not null")
    approved, good = F.col("prediction") == 1, F.col("label") == 1
    bands = (
        _predicted_decisions(spark, data_dir, "label").join(ages, KEY)
        .groupBy("model_version", age_band("age").alias("age_band"))
        .agg(F.count("*").alias("decisions"), F.count_if(approved).alias("approved"),
             F.count_if(good).alias("good"), F.count_if(good & approved).alias("good_approved"))
        .withColumn("approval_rate", F.col("approved") / F.col("decisions"))
    )
    best = F.max("approval_rate").over(Window.partitionBy("model_version"))
    return bands.select(
        "model_version", "age_band", "decisions", "approved", "approval_rate",
        F.try_divide("approval_rate", best).alias("impact_ratio"), "good",
        F.try_divide("good_approved", "good").alias("good_approval_rate"))


def model_replacement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which logged decisions the saved model would reverse, and how those applicants turned out.

    Applications that the model learned from are counted apart.
    """
    rows = with_assignment(current_rows(spark, data_dir, [KEY, *MODEL_INPUTS, "label"]))
    scored = score(saved_model(spark, data_dir), rows, keep=(KEY, "label", "is_train")).select(
        KEY, "label", (F.col("is_train") & F.col("label").isNotNull()).alias("in_training"),
        F.col("prediction").alias("new_prediction"))
    logged = _predicted_decisions(spark, data_dir).withColumnRenamed("prediction", "old_prediction")
    counts = logged.join(scored, KEY).groupBy("model_version", "in_training", "old_prediction", "new_prediction").agg(
        F.count("*").alias("decisions"), F.count("label").alias("known"), F.count_if(F.col("label") == 1).alias("good"))
    return counts.withColumn("good_rate", F.try_divide("good", "known"))


def score_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: the share of requests that the saved model approves, and the outcomes of
    the applications they became."""
    scored = score(saved_model(spark, data_dir), score_requests_table(spark, data_dir), keep=("request_id", "channel"))
    links = read_table(spark, data_dir, "request_applications").select("request_id", KEY).distinct()
    labels = current_rows(spark, data_dir, [KEY, "label"]).where("label is not null")
    outcomes = links.join(labels, KEY).select("request_id", "label")
    approved, good = F.col("prediction") == 1, F.col("label") == 1
    known = F.col("label").isNotNull()
    counts = scored.join(outcomes, "request_id", "left").groupBy("channel").agg(
        F.count("*").alias("scored"), F.count_if(approved).alias("approved"),
        F.count_if(known).alias("known"), F.count_if(good).alias("good"),
        F.count_if(known & approved).alias("known_approved"), F.count_if(good & approved).alias("good_approved"))
    return counts.select(
        "channel", "scored", "approved", F.try_divide("approved", "scored").alias("approval_rate"),
        "known", "good", F.try_divide("good", "known").alias("good_rate"),
        "known_approved", "good_approved", F.try_divide("good_approved", "known_approved").alias("approved_good_rate"))


def decline_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each declined request, how far every input pulled its score from that of the
    average training applicant, the strongest reason against it first.

    The saved model's scaler holds the training means, so no training row is
    read.  The reasons are written as a table.
    """
    model = saved_model(spark, data_dir)
    scaler, regression = model.stages[2], model.stages[-1]
    declined = model.transform(score_requests_table(spark, data_dir)).where("prediction = 0")
    values = vector_to_array("features")
    reasons = []
    for i, feature in enumerate([*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]):
        deviation = float(scaler.std[i])
        mean = float(scaler.mean[i]) / deviation if deviation else 0.0
        pull = F.lit(float(regression.coefficients[i])) * (values[i] - F.lit(mean))
        reasons.append(F.struct(pull.alias("contribution"), F.lit(i).alias("position"), F.lit(feature).alias("feature")))
    ranked = declined.select("request_id", F.posexplode(F.array_sort(F.array(*reasons))).alias("rank", "reason"))
    out = f"{job_dir(spark, 'decline_reasons', data_dir)}/reasons"
    ranked.select("request_id", "reason.feature", "reason.contribution",
                  (F.col("rank") + 1).alias("reason_rank")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of evidence per bin and information value per model input.

    Numeric inputs fall into ten bins by rank, categories are bins of their
    own, and missing values share the bin NULL.  All inputs are first counted
    per distinct value in one pass.
    """
    rows = current_rows(spark, data_dir, [KEY, *MODEL_INPUTS, "label"]).where("label is not null")
    types = {f.name: f.dataType for f in rows.schema.fields}
    nothing = F.lit(None)
    inputs = [F.struct(F.lit(c).alias("feature"), F.when(~is_missing(c, types[c]), F.col(c).cast("double")).alias("value"),
                       nothing.cast("string").alias("bin")) for c in NUMERIC_FEATURES]
    inputs += [F.struct(F.lit(c).alias("feature"), nothing.cast("double").alias("value"), F.col(c).alias("bin"))
               for c in CATEGORICAL_FEATURES]
    counts = stored(rows.select("label", F.inline(F.array(*inputs))).groupBy("feature", "value", "bin").agg(
        F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("good"), F.count_if(F.col("label") == 0).alias("bad")))

    numbers = counts.where("value is not null")
    sizes = numbers.groupBy("feature").agg(F.sum("n").alias("rows"))
    ranked = running_totals(numbers, ["feature"], "value", ["n"], descending=False).join(sizes, "feature")
    smaller = F.col("cum_n") - F.col("n")
    binned = ranked.withColumn("bin", F.floor(INFORMATION_BINS * smaller / F.col("rows")).cast("string"))
    bins = binned.select("feature", "bin", "good", "bad").union(
        counts.where("value is null").select("feature", "bin", "good", "bad")).groupBy("feature", "bin").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad"))

    totals = counts.groupBy("feature").agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    good_share, bad_share = F.try_divide("good", "all_good"), F.try_divide("bad", "all_bad")
    evidence = F.log(F.try_divide(F.try_divide(F.col("good") + 0.5, F.col("all_good")),
                                  F.try_divide(F.col("bad") + 0.5, F.col("all_bad"))))
    weighed = stored(bins.join(totals, "feature").select(
        "feature", "bin", "good", "bad", evidence.alias("woe"), ((good_share - bad_share) * evidence).alias("part")))
    strength = weighed.groupBy("feature").agg(F.sum("part").alias("information_value"))
    return weighed.drop("part").join(strength, "feature")


def _quarter_number(day: Column) -> Column:
    return F.year(day) * 4 + F.quarter(day)


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter: the AUC on its applications of a model fitted on what was known when it began.

    A version is what was known of its application from the quarter after it came
    in until the one after a later version did.  So the feed is reduced once, every
    version goes into the training sets of these quarters, and all quarters' models
    are fitted together.  A quarter without test rows, or whose training rows lack a
    class, has no row.
    """
    columns = [KEY, "applied_at", "received_at", *MODEL_INPUTS, "label"]
    applied = _quarter_number(utc_day("applied_at"))
    newest_first = Window.partitionBy(KEY).orderBy(F.desc("received_at"))
    later = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    versions = stored(
        application_feed(spark, data_dir).select(*columns)
        .withColumns({"quarter": applied, "known_from": F.greatest(applied, _quarter_number(utc_day("received_at"))) + 1})
        .withColumns({"known_until": F.min("known_from").over(later), "age_rank": F.row_number().over(newest_first)})
        .where("label is not null").select(*MODEL_INPUTS, "label", "quarter", "known_from", "known_until", "age_rank"))
    tested = versions.where("age_rank = 1").withColumns({"set": F.col("quarter"), "is_train": F.lit(False)})
    last = tested.agg(F.max("set")).first()[0]
    used = versions.withColumn("until", F.least("known_until", F.lit(last) + 1)).where("known_from < until")
    learned = used.withColumns({"set": F.explode(F.sequence("known_from", F.col("until") - 1)), "is_train": F.lit(True)})
    inputs = ["set", "is_train", *MODEL_INPUTS, "label"]
    table = modelling_sets(learned.select(*inputs).unionByName(tested.select(*inputs)), SPEC)

    both_classes = set_sizes(table).where("positives between 1 and n - 1").select("set", F.col("n").alias("train_rows"))
    fits = fit_sets(table, [SPEC.reg_param], SPEC.max_iter)
    scored = score_sets(table, [(i, fit.set, fit.weights(SPEC.max_iter)) for i, fit in enumerate(fits)], ["label"])
    auc = exact_auc(scored, ["set"], "prob_good").join(both_classes, "set")
    first_day = F.make_date(F.floor((F.col("set") - 1) / 4).cast("int"), (F.col("set") - 1) % 4 * 3 + 1, F.lit(1))
    return auc.select(first_day.alias("quarter"), "train_rows", F.col("n_rows").alias("test_rows"), "auc")

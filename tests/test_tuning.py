"""Grid search results agree with independent refits scored by MLlib's evaluator."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tabrisk.operators.model import fit_pipeline
from tabrisk.plans import credit_model


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/sf0.01"


def test_fold_auc_matches_independent_refit(spark, data):
    folds = credit_model.cross_validation_fold_auc(spark, data).collect()
    assert sorted((r.param_index, r.fold) for r in folds) == [(i, f) for i in range(6) for f in range(3)]
    rows = credit_model.complete_training_rows(credit_model.modelling_rows(spark, data))
    pick = next(r for r in folds if r.param_index == 2 and r.fold == 1)
    model = fit_pipeline(rows.where(F.col("fold") != 1),
                         credit_model.SPEC.with_params(reg_param=pick.reg_param, max_iter=pick.max_iter))
    held = rows.where(F.col("fold") == 1)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                              metricName="areaUnderROC", numBins=0)
    assert pick.auc == pytest.approx(evaluator.evaluate(model.transform(held)), abs=1e-9)
    assert pick.eval_rows == held.count()
    assert pick.train_rows == rows.count() - held.count()


def test_grid_summary_and_winner(spark, data):
    folds = credit_model.cross_validation_fold_auc(spark, data).collect()
    grid = {r.param_index: r for r in credit_model.tune_credit_model(spark, data).collect()}
    assert [(grid[i].reg_param, grid[i].max_iter) for i in range(6)] == [
        (0.001, 50), (0.001, 100), (0.01, 50), (0.01, 100), (0.1, 50), (0.1, 100)]
    for i in range(6):
        mean = sum(r.auc for r in folds if r.param_index == i) / 3
        assert grid[i].mean_auc == pytest.approx(mean, abs=1e-12)
    best = [i for i in range(6) if grid[i].is_best]
    top = max(grid[i].mean_auc for i in range(6))
    assert best == [min(i for i in range(6) if grid[i].mean_auc == top)]
    tuned = credit_model.tuned_holdout_auc(spark, data).first()
    assert tuned.param_index == best[0] and 0.5 < tuned.test_auc <= 1.0
    assert tuned.test_rows == credit_model.score_holdout_rows(spark, data).count()


def test_evaluation_report_tables(spark, data):
    index = {r.table: r for r in credit_model.model_evaluation_report(spark, data).collect()}
    assert set(index) == set(credit_model.REPORT_TABLES)
    assert index["coefficient_ranking"].rows == 8 and index["confusion_matrix"].rows == 2
    assert index["score_histogram"].rows == 60 and index["metric_summary"].rows == 7
    metrics = {r.metric: r for r in credit_model.evaluate_holdout(spark, data).collect()}
    cm = credit_model.holdout_confusion_matrix(spark, data).collect()
    assert sum(r.predicted_bad + r.predicted_good for r in cm) == metrics["test_rows"].value
    assert metrics["weighted_recall"].value == pytest.approx(metrics["accuracy"].value)
    assert metrics["auc"].grade in ("excellent", "good", "needs tuning")


def test_winner_saved_and_unscored_reported(spark, data, caplog):
    import logging

    from tabrisk.sources.models import model_load

    best = credit_model.tune_credit_model(spark, data).where("is_best").first()
    saved = model_load(credit_model.tuned_model_path(spark, data)).stages[-1]
    assert (saved.getRegParam(), saved.getMaxIter()) == (best["reg_param"], best["max_iter"])
    with caplog.at_level(logging.INFO, logger="tabrisk.plans.credit_model"):
        scored = credit_model.score_new_applicants(spark, data)
    unscored = credit_model.unscored_request_count(spark, data)
    assert any(f"{unscored} left unscored" in m for m in caplog.messages)
    assert scored.count() + unscored == credit_model.score_requests_table(spark, data).count()

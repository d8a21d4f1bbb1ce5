"""The credit model: category codes, assembly, scaling and logistic regression.

A :class:`ModelSpec` names the inputs and hyperparameters; the pipeline
is plain MLlib (``StringIndexer``, ``VectorAssembler``,
``StandardScaler``, ``LogisticRegression``), so fitting is distributed
(one aggregation per estimator, then one tree-aggregate per solver
step) and scoring is a narrow projection with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabrisk.columns import CATEGORICAL_FEATURES, CATEGORY_CODE_COLUMNS, NUMERIC_FEATURES
from tabrisk.sources.models import reloaded


@dataclass(frozen=True)
class ModelSpec:
    """Inputs and hyperparameters of the credit model (defaults: the standard scorecard setup)."""

    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES
    coded: tuple[str, ...] = CATEGORY_CODE_COLUMNS
    label: str = "label"
    reg_param: float = 0.01
    elastic_net: float = 0.0
    max_iter: int = 100
    tol: float = 1e-12
    threshold: float = 0.5
    extra: tuple = field(default=())

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.coded

    def with_params(self, **kw) -> "ModelSpec":
        return replace(self, **kw)


def feature_stages(spec: ModelSpec) -> list:
    """Codes (unseen and NULL get one extra code), assembly that silently drops rows
    with a NULL or NaN input, and scaling by the sample standard deviation without
    centring."""
    indexer = StringIndexer(
        inputCols=list(spec.categorical), outputCols=list(spec.coded),
        handleInvalid="keep", stringOrderType="frequencyDesc")
    assembler = VectorAssembler(inputCols=list(spec.features), outputCol="raw_features",
                                handleInvalid="skip")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features",
                            withStd=True, withMean=False)
    return [indexer, assembler, scaler]


def classifier(spec: ModelSpec) -> LogisticRegression:
    """L2-regularised binary logistic regression on the scaled features."""
    return LogisticRegression(featuresCol="features", labelCol=spec.label,
                              maxIter=spec.max_iter, regParam=spec.reg_param,
                              elasticNetParam=spec.elastic_net, threshold=spec.threshold,
                              tol=spec.tol)


def build_pipeline(spec: ModelSpec) -> Pipeline:
    """Unfitted stages: the feature stages followed by the classifier."""
    return Pipeline(stages=[*feature_stages(spec), classifier(spec)])


def fit_features(train: DataFrame, spec: ModelSpec) -> PipelineModel:
    """Codes, assembly and scaling fitted on ``train`` only, without a classifier."""
    return Pipeline(stages=feature_stages(spec)).fit(train)


def fit_pipeline(train: DataFrame, spec: ModelSpec) -> PipelineModel:
    """Fit codes, scaling and the classifier on ``train`` only.

    A classifier fresh from its fit keeps a summary that refers to the
    session, and so to anything else the caller has attached to the session,
    serialisable or not.  Saved and loaded back it holds its numbers alone.
    """
    model = build_pipeline(spec).fit(train)
    return PipelineModel([*model.stages[:-1], reloaded(model.stages[-1])])


def score(model: PipelineModel, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus margin, prob_good (P(label 1)) and prediction.

    Rows with a NULL or NaN numeric input are dropped, as the assembler does.
    """
    out = model.transform(df)
    return out.select(
        *keep,
        vector_to_array("rawPrediction").getItem(1).alias("margin"),
        vector_to_array("probability").getItem(1).alias("prob_good"),
        F.col("prediction"),
    )


def coefficient_table(spark: SparkSession, model: PipelineModel, spec: ModelSpec) -> DataFrame:
    """position, feature, coefficient, direction: one row per feature plus the intercept.

    Coefficients are per standard deviation of each input; direction is
    'increases' above zero and 'decreases' otherwise (NULL for the intercept).
    """
    lr = model.stages[-1]
    coefs = [float(c) for c in lr.coefficients.toArray()]
    rows = [(i, name, c, "increases" if c > 0 else "decreases")
            for i, (name, c) in enumerate(zip(spec.features, coefs))]
    rows.append((len(coefs), "intercept", float(lr.intercept), None))
    schema = T.StructType([
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("direction", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)


def feature_importance(coefficients: DataFrame) -> DataFrame:
    """Rank features by absolute coefficient, descending; ties keep feature order."""
    feats = coefficients.where(F.col("feature") != "intercept")
    # One row per model input: a handful of rows, so one ordered window is fine.
    order = Window.orderBy(F.abs("coefficient").desc(), F.col("position").asc())
    return feats.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "feature", "position", "coefficient",
        F.when(F.col("coefficient") > 0, "positive").otherwise("negative").alias("impact"),
    )


def scale_factor_table(spark: SparkSession, model: PipelineModel, spec: ModelSpec) -> DataFrame:
    """position, feature, std, scale: the training sample deviations (scale 0 when std is 0)."""
    std = [float(s) for s in model.stages[2].std.toArray()]
    rows = [(i, name, s, (1.0 / s) if s != 0 else 0.0)
            for i, (name, s) in enumerate(zip(spec.features, std))]
    schema = T.StructType([
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("std", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
    ])
    return spark.createDataFrame(rows, schema)


def assembled_features(model: PipelineModel, df: DataFrame, keep: tuple[str, ...] = (),
                       scaled: bool = False) -> DataFrame:
    """Apply the fitted codes and assembly (and scaling if asked) as an array of doubles."""
    stages = model.stages[:3] if scaled else model.stages[:2]
    out = PipelineModel(stages).transform(df)
    col = "features" if scaled else "raw_features"
    return out.select(*keep, vector_to_array(col).alias("features"))

"""Saving and loading fitted pipelines."""

from __future__ import annotations

import time
import uuid

from pyspark.ml import Model, PipelineModel
from pyspark.sql import SparkSession

from tabrisk.session import newest_whole, shared_dir

#: Marks a version that is complete.
SAVED = "_SAVED"


def model_save(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Persist every fitted stage under ``path``.

    An existing model there is an error unless ``overwrite`` is set, which
    replaces it; set it only for a folder the caller's own job owns.
    """
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def save_version(spark: SparkSession, model: PipelineModel, folder: str) -> str:
    """Save ``model`` as the newest version under ``folder``; returns its own path.

    Readers keep the version they have, and see the new one once it is whole.
    """
    path = model_save(model, f"{folder}/{time.time_ns():020d}")
    files = spark.sparkContext._jvm.org.apache.hadoop.fs
    whole = files.Path(path, SAVED)
    whole.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(whole).close()
    return path


def newest_version(spark: SparkSession, folder: str) -> str | None:
    """The path of the last model saved whole under ``folder``, if any."""
    return newest_whole(spark, folder, SAVED)


def model_load(path: str) -> PipelineModel:
    """Restore a pipeline that scores exactly as the saved one did."""
    return PipelineModel.load(path)


def reloaded(stage: Model) -> Model:
    """``stage`` as it comes back from storage; the copy written for that is removed again."""
    spark = SparkSession.getActiveSession()
    path = f"{shared_dir(spark)}/tabrisk/fits/{uuid.uuid4().hex}"
    stage.save(path)
    loaded = type(stage).load(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return loaded

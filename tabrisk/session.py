"""Where jobs keep the files they make: the folder the cluster shares."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that outlives this application.

    It is the folder the cluster names in ``spark.checkpoint.dir``, or the
    one given to ``SparkContext.setCheckpointDir``.  Spark keeps each
    application's own checkpoints in a fresh subfolder there; models, tables
    and stream checkpoints that a later application must find again go to
    the folder itself.  Without such a setting it is a folder beside the
    warehouse tables.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rpartition("/")[0]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_tabrisk"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    Several consumers then share one computation, and a lost executor costs
    no more than the reads it was doing.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def newest_whole(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> str | None:
    """The last subfolder of ``folder``, by name, in which ``marker`` says that it is whole."""
    files = spark.sparkContext._jvm.org.apache.hadoop.fs
    marked = files.Path(folder, f"*/{marker}")
    found = marked.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marked)
    return max((str(file.getPath().getParent().toString()) for file in found or ()), default=None)


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """One job's folder for one input folder, the same in every application."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/tabrisk/{job}/{digest}"

"""tabrisk: credit-risk modelling operators on Spark DataFrames.

The package turns the usual scorecard workflow -- profile an applicant
table, derive features, split repeatably, fit a regularised logistic
model, score new records and evaluate scored tables -- into composable
DataFrame operators.  Everything runs as Spark jobs; only model
parameters and small aggregates ever reach the driver.

Layout:

- ``functions``: Column expressions (hash splits, bands, points, scores).
- ``sources``: table, CSV, upload and model readers and writers.
- ``operators``: DataFrame to DataFrame building blocks (current
  versions, profiles, ranking metrics, curves, features, models).
- ``plans``: end-to-end jobs over the applications, decisions,
  score_requests, upload_lines and brokers tables, each taking
  ``(spark, data_dir)`` and returning a DataFrame.
- ``streaming``: Structured Streaming jobs with checkpointed state.
"""

__version__ = "0.1.0"

"""steerage: survival-classification analytics on Spark.

Passenger manifests go in as Parquet tables or raw CSV lines; profiles,
features, imputations, fitted classifiers, searches and predictions come out
as Spark DataFrames and Spark ML pipelines.

Layout:

* ``sources``   - reading and cleaning the passenger tables, CSV export
                  lines and prediction runs; stores that are merged into.
* ``functions`` - column expressions (titles, missing-value rules, ...).
* ``operators`` - reusable DataFrame operators and Spark ML stages
                  (exact quantiles, distributed ranks, KNN imputation,
                  k-means banding, encoders, scalers, classifiers, search).
* ``plans``     - the named jobs, each a function of ``(spark, base_dir)``.
* ``streaming`` - Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"

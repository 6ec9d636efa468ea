"""signalframe: gait analytics for phone motion-sensor recordings, built on Spark DataFrames.

Sub-packages:

* ``sources``    reading the study tables, the recording catalogue and the raw motion files
* ``functions``  column expressions (phone model classes, safe arithmetic, hashing)
* ``operators``  DataFrame operators: series, turns, windows, features, aggregation, cohort, metrics, models
* ``plans``      whole jobs and named queries taking ``(spark, tables_dir)``
* ``streaming``  incremental intake of newly arriving catalogue rows
"""

__all__ = ["params"]

"""cohortlens: profile physicians by what they bill and prescribe, and
classify them against a cohort, as PySpark DataFrame and MLlib jobs.

Sub-packages:

* ``sources``   -- typed readers and writers for the four input tables.
* ``functions`` -- column expressions (tokens, check digits, hashing, ratios).
* ``operators`` -- DataFrame -> DataFrame building blocks (labels, sampling,
  pair sums, TF-IDF, centroids, cosines, matrices, splits, metrics, reports).
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming ingestion and running totals.
"""

__version__ = "0.1.0"

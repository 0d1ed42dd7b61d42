"""Outlier detection and streaming price scoring as composable Spark DataFrame operators.

Two workloads share this package:

* Project outliers (batch): parse raw project-tracker CSV exports, keep the latest
  snapshot of every project, cluster the projects with k-means (or against given
  centres) and report those whose squared distance to their centre has an extreme
  z-score.
* House prices (batch and streaming): validate the sale history, fit a random-forest
  price model on it, then decode, validate and price listing messages as they
  arrive from a topic.

Every operator takes and returns a DataFrame; the caller owns the SparkSession.
"""

__version__ = "0.1.0"

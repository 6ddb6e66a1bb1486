"""lifeboat: binary classification on tables, built on Spark.

Feature rules, profiling, exact stratified splits, random-forest training and
tuning, exact quality metrics, acceptance gates, a model registry kept as
plain tables, and batch or streaming scoring. Every step is a DataFrame, Spark
ML or Structured Streaming job, so no dataset has to fit on one machine.
"""

__version__ = "0.1.0"

"""ordinal_forest: classify tabular observations into ordered classes on Spark.

Delimited observation files become labelled LibSVM data, scores are banded
into hazard classes, random forests are trained on reproducible holdout
splits and judged by exact and within-one-class error, saved forests score
whole tables by majority vote, and the telemetry log endpoint's data handling
runs as batch and streaming jobs. Everything is a DataFrame job.
"""

__version__ = "0.1.0"

"""zonelake: a Spark-native data lake for company filing metadata.

Submission documents are parsed, validated and deduplicated into a raw zone of
CSV files partitioned by filing month, curated into masked Parquet partitioned
by year and month, and rolled up into refined tables. Reports, per-role column
views and a sensitive-identifier scanner run on top. Every operator is a
DataFrame-to-DataFrame function built from Spark's own readers, expressions and
optimizer, so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"

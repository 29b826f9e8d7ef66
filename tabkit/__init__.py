"""tabkit: tabular analytics and classification on Spark DataFrames.

The library answers cohort questions over a health self-screening survey, cleans and
profiles space-delimited veterinary colic records, trains and evaluates a small
neural-network classifier on them with ``pyspark.ml``, and counts words in text
files.  Every step is a function from DataFrame to DataFrame (or a fitted
``pyspark.ml`` model), so the same code runs on a laptop or on a cluster.

Subpackages:

* ``functions``  column expressions (tokenizing, lenient casts, flags, names)
* ``sources``    readers and writers for CSV, plain text and delimited records
* ``operators``  reusable DataFrame operators (cleaning, grouping, top-k, sketches,
                 feature stages, the network and its metrics)
* ``plans``      the jobs: survey questions, record preparation, classification
                 and word counts, each taking the folder of input tables
* ``streaming``  Structured Streaming versions of the ingest and counting jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

"""Listing analytics on Spark.

Feature engineering, text analytics, profiling, reproducible splits,
classifiers and evaluation for rental listings, written with the Spark
DataFrame API so every row-level pass runs on the cluster.

Layout:

* ``functions`` -- column expressions (text cleaning, tags, dates, hashing).
* ``sources``   -- readers and writers for the listing feed, JSON shards, CSV.
* ``operators`` -- DataFrame-to-DataFrame building blocks and model jobs.
* ``plans``     -- named queries that compose operators over a data folder.
* ``streaming`` -- Structured Streaming intake and scoring of listing files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python tasks (the per-partition steps of trees and
# boosting) are shipped by value, so executors need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

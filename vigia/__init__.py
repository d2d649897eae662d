"""vigia: a daily environment-and-health panel per municipality, built on Spark.

Raw inputs (hospital admissions, weather-station readings, air-quality pages,
reanalysis grids, satellite swaths and a monthly climate index) are turned into
one row per (municipality, day).  Every step is a DataFrame transformation that
processes all municipalities in one job; nothing loops over municipalities on
the Spark driver.

Layout:

* ``sources``   readers of landed tables and files, and sinks that write results
* ``functions`` Column expressions and small vectorised helpers
* ``operators`` DataFrame -> DataFrame building blocks
* ``plans``     jobs that read tables, compose operators and write outputs
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's pandas-UDF code with each task (pickled by value), so
# executors need no separate install of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

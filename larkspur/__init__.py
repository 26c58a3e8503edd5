"""larkspur: analytics jobs on Spark DataFrames.

Cleaning, grouped summaries, rankings, joins, hypothesis tests, smoothing of
many time series and model fitting, each written as a DataFrame-to-DataFrame
function that Spark plans and distributes.
"""

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Functions that run on executors (pandas UDFs, grouped functions) are
    # shipped by value, so executors need no installed copy of the package.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:
    pass

__all__ = ["session"]

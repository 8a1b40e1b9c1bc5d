"""tessera: Spark jobs for customer features, incident reports, post sentiment, news text
models and a stock ledger.

Every job is a function from DataFrames (or a data folder) to DataFrames, built from Spark SQL,
MLlib and Structured Streaming so that the heavy work runs on the cluster.

The few steps that run Python inside tasks (the ledger fold, accent stripping, lossy counting,
the streaming ledger) are shipped to executors by value, so executors need the Python
dependencies (pandas, pyarrow) but not this package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

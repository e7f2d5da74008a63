"""Agglomerative hierarchical clustering of distance tables on Spark DataFrames.

The package's functions run inside Spark tasks (``mapInPandas``,
``applyInPandas``); registering it for pickling by value ships that code with
each task, so executors need no separate install of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

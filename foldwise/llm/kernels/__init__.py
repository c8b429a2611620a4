"""Executor-side kernels that run between Spark's scans, shuffles and joins.

These modules are pickled by value with each task and import nothing from the rest of the library,
so it does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""NumPy kernels that run inside Spark tasks, between scans and shuffles.

They are pickled by value and import nothing from the rest of the library, so it does not need to
be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

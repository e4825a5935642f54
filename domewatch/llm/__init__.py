"""Text corpus preprocessing for LLM training. Nothing else in the library imports this package."""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

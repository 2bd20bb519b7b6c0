"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Several of them run NumPy or Arrow kernels inside their tasks. Those kernels travel with the job, so
executors need the packages of the `llm` extra but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Jobs that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries``
runs them over stored tables. Functions that run inside tasks are sent to the
executors by value, so the package needs no installation there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Preparing text corpora for language-model training, as Spark jobs.

One module per operator; ``tasks`` applies each to a folder of tables.
Functions that run inside Python workers are sent by value, so executors need
numpy, pyarrow and xxhash but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

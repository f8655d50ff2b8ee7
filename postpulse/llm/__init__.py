"""Prepare a corpus for language-model training: score, scan, deduplicate and tokenize it.

Spark handles partitioning, shuffles and joins; NumPy does the computation within tasks, in batches
of about 1 MB of text. All operators process full texts and treat null as empty. Each reads only the
specified columns, so other input columns never collide with its intermediate column names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

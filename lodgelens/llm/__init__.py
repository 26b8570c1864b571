"""Prepare text corpora for language model training: archiving, filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so Python workers can run its code without the library installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

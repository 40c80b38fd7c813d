"""Preparing text corpora for language-model training: cleaning, deduplication,
decontamination, filtering, search and mixing over tables of any size.

Every operator takes and returns DataFrames; ``queries`` applies each one to the
standard corpus tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them: executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text preprocessing for language-model training: archives, filters, deduplication and encoding.

The operators take and return DataFrames. `jobs` applies them to the tables in a corpus folder.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

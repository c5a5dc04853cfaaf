"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Document operators expect a long `doc_id` and a string
`text`. Other columns are preserved, unless an output column of the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preparation for LLM training: archives, filtering, deduplication, data mixing and tokenization.

All operators take a DataFrame of documents with an integer ID column and a text column, whose names are configurable.
Operators that return their input rows preserve all other columns, but overwrite any named the same as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle the array code by value so that executors need numpy, pandas and pyarrow installed, but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

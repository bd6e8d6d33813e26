"""Text corpus preparation for language-model training: filtering, deduplication, scoring, mixing and packing.

Operators take and return DataFrames; `tillroll.llm.jobs` runs each on a data directory. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only NumPy, PyArrow and the tokenizer library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

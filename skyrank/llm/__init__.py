"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; :mod:`skyrank.llm.queries` applies them
to a folder of tables. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions with their code, so executors need no copy of the library.
# Fitted models travel inside those functions for the same reason; Spark broadcasts large ones.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

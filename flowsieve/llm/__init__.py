"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

A *documents* table has an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, an operator returns
one row per input row, passes extra columns through, and overwrites any that share a name with its output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

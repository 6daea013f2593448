"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. `queries` applies each operator to a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

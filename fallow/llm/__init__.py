"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Each module holds one operator, and
:mod:`fallow.llm.queries` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface, and a function of
(spark, folder of tables) that applies it to a whole table.  Functions that
run inside Python tasks are shipped by value, so executors need not have
this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

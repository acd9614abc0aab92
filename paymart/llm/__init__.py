"""Operators that prepare text corpora for language-model training.

Functions of this package that run on executors are sent along with their code,
so that executors need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

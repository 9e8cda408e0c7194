"""Operators that prepare text corpora for LLM training. The rest of the library does not depend on them."""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value, so the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])

"""Prepare a text corpus for language model training, from web archives to packed sequences.

The rest of staylens does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's UDF code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

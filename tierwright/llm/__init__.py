"""Prepare text for language model training: filter, deduplicate, mix, format and pack it.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare a text corpus for training language models.

The rest of the library does not depend on this subpackage. See README.md in this directory for operator details.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

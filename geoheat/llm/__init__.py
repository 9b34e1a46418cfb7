"""Operators that prepare text for language-model training: filtering, de-duplication, scanning, packing.

Python tasks carry this package's code with them, so workers need not have it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

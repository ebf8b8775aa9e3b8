"""Text preprocessing for language-model training: filtering, deduplication, scrubbing and packing.

Every operator takes a DataFrame and reads only its documented columns, so extra columns cannot
cause name collisions. Null text is treated as empty, and empty input produces an empty result.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only its third-party dependencies installed.
# This does not apply to broadcast variables, which must not hold instances of its classes.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

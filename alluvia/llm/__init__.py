"""Text corpus preprocessing for language model training.

Every operator processes texts without truncation and returns an empty result for empty input.
Inputs may have extra columns with any name. Operators that return the input columns pass these
through, overwriting any whose name matches an output column. Each operator documents how it
handles nulls, ties and duplicates.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy and pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

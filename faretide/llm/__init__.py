"""Text corpus preprocessing for language-model training.

Operators take a DataFrame with `doc_id` (an integer) and `text`. They ignore all other columns,
regardless of name, and return `doc_id` with their result columns. Null text is treated as an empty
string, and an empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preparation for language model training: filtering, deduplication and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and ignore
all other columns regardless of name. Null text is treated as an empty string. Nothing else in
pricetrail depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

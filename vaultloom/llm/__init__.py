"""Text corpus preparation for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, null text is treated as empty, empty input yields an empty result, texts are never
truncated, and an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preparation for training: filtering, deduplication, mixing and tokenisation.

Operators take DataFrames with the standard column names (``doc_id``, ``text``, ``source``). Other
columns are used only to distinguish rows for tie-breaking or sampling. Operators that return their
input rows pass these columns through, overwriting only those with the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

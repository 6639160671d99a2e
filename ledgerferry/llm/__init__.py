"""Operators that turn a raw text corpus into training data.

A documents DataFrame has a bigint `doc_id` and a string `text`. Reporting operators return
`doc_id` and their result columns, one row per input row, and ignore all other columns.
Filtering and resampling operators return the input columns unchanged. Both accept additional
input columns with any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with the columns ``doc_id`` and ``text``. See README.md in this directory for usage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Filtering, deduplication and encoding of text corpora for language model training.

Most operators take a DataFrame of documents with ``doc_id`` and ``text`` columns, and all ignore
extra columns regardless of their names. Unless documented otherwise, null text is treated as
empty and invalid UTF-8 bytes are decoded as U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors need only the third-party libraries, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

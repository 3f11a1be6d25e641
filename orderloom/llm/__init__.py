"""Training corpus preparation: deduplication, decontamination, scoring, classification and mixing.

Operators take a table of documents with ``doc_id`` and ``text`` and ignore all other columns, regardless of name.
Null text is treated as empty, and empty input produces empty output. Tasks process text in batches of a few
megabytes, so memory usage scales with the longest document rather than the partition size.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Corpus preparation for language-model training: filter, deduplicate, tokenize and pack.

Document operators read the ``doc_id`` and ``text`` columns. All other columns, regardless of
name, are ignored by the reports and passed through unchanged by the filters.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

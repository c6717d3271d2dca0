"""Prepare a corpus of documents for training language models: filter, deduplicate, score and mix it.

The operators take a DataFrame with ``doc_id`` and ``text`` columns. See ``documents`` for their shared conventions.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the numeric libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preparation for language-model training: filtering, deduplication, tokenisation, packing and search.

Nothing else in the library imports this package. Its operators take a DataFrame of documents with an integer
``doc_id`` and a ``text`` column. Other columns are ignored unless listed in ``keep``, and an output column replaces
a passthrough column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and executors need only its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

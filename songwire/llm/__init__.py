"""Text corpus preprocessing for language-model training: filter, deduplicate, tokenise and pack.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns and ignores all other columns,
regardless of their names. Nothing else in songwire depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Training data preparation for raw corpora: filtering, deduplication, redaction, search and mixing.

Document DataFrames have an integer ``doc_id`` and a ``text`` column. Operators that add columns
overwrite existing columns with the same name and pass all others through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

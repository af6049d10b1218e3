"""Operators that turn a web crawl into training data for language models.

They take a DataFrame of documents with at least ``doc_id`` and ``text``. Unless documented
otherwise, words are split on ASCII whitespace and null text is treated as empty. IDs may be null or
duplicated. Output columns overwrite input columns of the same name, and extra input columns never
affect the result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

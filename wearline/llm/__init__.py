"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. All operators handle
edge cases the same way:

* Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
* Text is never truncated, regardless of length.
* Other columns are never read, so their names cannot collide with output columns.
* An empty corpus produces an empty result with the same output schema.
* Row-level operators produce output for every row, including those with null or duplicate ids.
* Cross-document operators drop rows with a null id and deduplicate by id, keeping the
  lexicographically greatest text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

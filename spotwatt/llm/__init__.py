"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame of documents (with ``doc_id`` and ``text``) or of embeddings. Unless documented otherwise:

* it returns one row per input row, so duplicates are preserved and empty input produces empty output;
* a null or duplicate ``doc_id`` is accepted, because results are joined back on both id and text;
* other columns pass through, except that a result column overwrites an input column of the same name.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Prepare a corpus of documents for training a language model.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, null text is treated as empty, reports return one row per input row (including
duplicates), and an empty corpus produces an empty result. Text is never truncated. Other columns
may have any name: reports ignore them, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

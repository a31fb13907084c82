"""Prepare text corpora for training: filtering, deduplication, mixing and tokenization.

The operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Ids may be null or
duplicated. Extra columns may have any name, but are overwritten by output columns of the same name.
Invalid UTF-8 is compared as raw bytes, but decoded as U+FFFD by tokenizers and classifiers.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

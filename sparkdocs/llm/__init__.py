"""Prepare text for training language models: filter, deduplicate, decontaminate, anonymise, score and mix.

Operators read the ``doc_id`` and ``text`` columns of a document table. Each row is treated as a separate
document, even if its id is null or duplicated, and null text is treated as empty. Additional
columns may have any name: reports omit them, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

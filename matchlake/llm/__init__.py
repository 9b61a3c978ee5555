"""Prepare a text corpus for language model training. See this package's ``README.md``.

Documents are rows with an integer ``doc_id`` and a ``text``; null text is treated as empty.
Operators that add columns overwrite columns of the same name and preserve the rest. Other operators
read only the columns they specify. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

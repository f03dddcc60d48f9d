"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless otherwise noted:

- A null text is treated as empty, and a null ``doc_id`` sorts last.
- Every input row produces its own result, even if its id or the entire row is duplicated.
- Other columns are never read or modified, regardless of name. Empty input yields empty output.
- Texts are never truncated and can be any length that fits in a single task's memory.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

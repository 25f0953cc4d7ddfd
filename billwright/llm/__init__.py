"""Text corpus preparation for language model training: cleaning, mixing and sharding.

Nothing else in the library depends on this package.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise,
operators return the input rows with result columns added. An input column with the same name as a
result column is overwritten; all other columns pass through unchanged, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle the vectorized code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

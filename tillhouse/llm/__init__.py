"""Corpus preparation for language model training: filtering, deduplication, tokenization and sharding.

Nothing else in the library depends on this package.

All operators follow these conventions:

- Each input row produces an output row, unless the operator is a filter. Duplicate rows are preserved.
- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Other columns pass through, whatever their names. An output replaces an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Prepare text corpora for language-model training: filtering, deduplication, mixing, encoding and search.

Nothing else in the library imports this package. Its operators follow three conventions:

- Operators that add columns preserve the input columns, overwriting any that share a name with an output column.
- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Reused results are materialized to the cluster's shared storage, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

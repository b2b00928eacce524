"""Corpus preparation for LLM training: extraction, filtering, dedup, tokenization and sharding.

All operators handle edge cases consistently. Null text is treated as empty, and a null ``doc_id``
sorts last. Rows with the same id but different text are distinct documents. Exact duplicate rows
count as one document, whose result is returned for each row. Empty input produces empty output.
Extra input columns never affect results, regardless of their names. Columns added by an operator
overwrite input columns with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

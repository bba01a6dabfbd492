"""Prepare a site's text as LLM training data: filtering, deduplication, scanning, mixing and sharding.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text, like empty text, has no words. Text is never truncated, regardless of length.
- A document is identified by its (ID, text) pair. A null ID is treated like any other ID, and duplicate rows
  of a document all get the same result.
- Other columns are ignored, regardless of name. Operators that return the documents pass those columns through,
  overwriting only the ones that share a name with a result column.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

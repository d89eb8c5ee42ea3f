"""Text corpus preprocessing for language model training.

Text operators take a DataFrame of documents with ``doc_id`` and ``text`` columns and handle edge
cases consistently:

* Null text is treated as an empty string, and long texts are never truncated.
* Every input row is a document. Identical rows are treated like any other duplicates, and ids may
  be null or duplicated.
* Empty input produces an empty result with the usual schema.
* Other columns are never read. Added columns overwrite existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preparation for language model training: filtering, deduplication, mixing and sharding.

Documents are rows with ``doc_id`` and ``text`` columns; some operators also require ``lang`` and ``source``.
Functions named ``with_...`` preserve all rows and columns and add new columns, overwriting any with the same name.
Reports return only their own columns, and filters preserve the input schema.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship this code with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

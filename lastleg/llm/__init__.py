"""Text preprocessing for language-model training: filtering, deduplication, decontamination, formatting and packing.

Document operators expect an integer ``doc_id`` column and a ``text`` column. Null and duplicate IDs are
handled as follows:

* Row-level operators process every row independently, including rows with null or duplicate IDs.
* Cross-document operators need a unique key. They drop rows with a null ID and deduplicate the rest
  by ID, keeping the lexicographically greatest text.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

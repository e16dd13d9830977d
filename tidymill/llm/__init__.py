"""Text corpus preparation for language model training: filtering, deduplication, mixing and encoding.

Document operators read the ``doc_id`` and ``text`` columns and ignore all others, regardless of their
names. Null text is treated as empty. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors need only the third-party dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preprocessing for language model training: cleaning, deduplication, scoring and packing.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. They read no other
columns unless documented, and extra input columns never collide with their internal column names.
"""

import sys

from pyspark import cloudpickle

# Pickle the helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

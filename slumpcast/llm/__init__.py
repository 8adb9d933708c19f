"""Text preprocessing for language-model training: cleaning, deduplication, labelling and packing.

Operators take *documents*: a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise,
ids may be null or duplicated, each row is a separate document, null text is treated as empty,
and other columns are passed through unchanged regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text preparation for language model training: filtering, deduplication, decontamination, packing and search.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Other columns pass through unless
an operator overwrites them with an output column of the same name. Where order matters, documents are ordered by
``doc_id``. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

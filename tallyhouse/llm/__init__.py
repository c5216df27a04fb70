"""Text corpus preparation for language model training.

Documents are rows with a ``doc_id`` and a ``text``; some operators also read ``lang`` and
``source``. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

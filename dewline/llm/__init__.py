"""Text corpus preprocessing for language model training.

Nothing else in the library imports this package. Its operators share these conventions:

- Documents are rows with an integer ``doc_id`` and a ``text``. Null text is treated as empty.
- Every input row produces a result, even if ids are null or duplicated. Empty input produces an
  empty result with the usual schema.
- Operators that add columns overwrite any with the same name and preserve the rest.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

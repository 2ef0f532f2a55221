"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, an operator returns the same rows with its results added as columns, and:

- output columns overwrite input columns of the same name, and all other columns pass through;
- empty input produces empty output;
- null text is treated as empty, and text is never truncated;
- rows without a ``doc_id`` use a surrogate key of at least 2**62, derived from their text;
- duplicate rows each get the result that a single copy would get.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame of documents with a ``text`` column. Those that compare or report on documents
also require an integer ``doc_id``. Unless documented otherwise:

* null text is treated as empty, and text is never truncated;
* each input row produces one output row, so duplicate rows produce duplicate results;
* output columns overwrite input columns of the same name, and other columns do not affect the result;
* empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy code by value so it ships with each task and executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

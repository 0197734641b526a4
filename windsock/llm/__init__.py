"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with `doc_id` and `text`, and share these conventions:

- Null text is treated as an empty string, and empty input produces an empty result.
- Every input row produces one output row, even if its id is null or duplicated.
- Other columns pass through, unless overwritten by an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

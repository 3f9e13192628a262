"""Text corpus preprocessing for language model training: filtering, deduplication, privacy and tokenization.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and returns one row per input row.
Unless an operator's docstring says otherwise:

- null text is treated as an empty string, and text is never truncated;
- other columns pass through, except that an output column overwrites an input column of the same name;
- duplicate rows get identical results, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that the library doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

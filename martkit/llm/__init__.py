"""Text preprocessing for LLM training: filtering, deduplication, scoring and tokenization.

Documents are rows with an integer ``doc_id`` and a string ``text``. Throughout this package, null
text is treated as empty, texts are processed in full, and other columns may have any name. Each
operator documents how it handles duplicate rows, ties and empty input.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

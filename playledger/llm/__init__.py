"""Text corpus preparation for language-model training: filtering, deduplication, scoring and tokenization.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and ignore all other columns
regardless of name. Empty input produces empty output. There are two kinds of operator:

* Per-document operators return one row per input row, even for duplicate or null ids.
* Cross-document operators return one row per ``doc_id``; see :func:`corpus.deduplicate_documents`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn a web crawl into training data for language models.

They take documents as a DataFrame with an integer ``doc_id`` and a string ``text``. Other columns
are ignored, regardless of name. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

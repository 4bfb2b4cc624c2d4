"""Text preprocessing for language model training: deduplication, filtering, annotation and mixing.

Operators read the columns ``doc_id`` and ``text`` and ignore all others. Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

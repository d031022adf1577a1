"""Prepare a training corpus from web pages and documents: extract, filter, deduplicate, tokenize and shard.

All operators handle edge cases the same way. Null text is treated as an empty string. Rows are identified by the
composite key of id and text, so ids may be null or duplicated. Other columns may have any name; a column added by an
operator overwrites an existing column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

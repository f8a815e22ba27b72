"""Text operators for preparing training corpora: scoring, deduplication, scanning, encoding.

Functions of this package that run inside tasks are sent to the executors by value, so
nothing has to be installed there beyond PySpark, pandas and pyarrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare a text corpus for training language models.

The functions that run inside tasks travel with them, so executors need only
numpy, pyarrow and pyspark.
"""

import sys

from logslice.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__])

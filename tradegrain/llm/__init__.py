"""Jobs that prepare a text corpus for training language models.

Inputs are DataFrames with a `text` column and an integer `doc_id`. Each row is a separate document, even if
its ID is null or duplicated. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

from tradegrain import errors

# Pickle this package and the errors module by value so executors don't need them installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)

"""Operators that turn raw pages, documents and chats into training data for language models.

Unless documented otherwise, null text is treated as an empty string, duplicate rows are processed
independently, empty input produces empty output, and added columns overwrite input columns of the
same name. All other input columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Preparing a text corpus for language-model training: filters, de-duplication, search, mixing and packing."""

import sys

from pyspark import cloudpickle

# Functions of this subpackage travel to the executors as they are, so the executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Preparing a text corpus for language-model training: deduplication,
decontamination, filtering, secret scanning, archiving and mixing."""

import sys

from pyspark import cloudpickle

# Tasks carry the operators' code with them, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

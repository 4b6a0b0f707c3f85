"""Matinee: film catalog, retrieval and question answering as Spark jobs."""

import sys

from pyspark import cloudpickle

# Pickle task-side Python code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

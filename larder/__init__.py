"""Early warning of school-meal supply shortages, built on Apache Spark.

``larder.plans`` and ``larder.streaming`` contain the runnable jobs. They are composed from the
DataFrame transformations in ``larder.operators``, the column expressions in ``larder.functions``
and the readers and writers in ``larder.sources``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few helpers that run in Python workers by value, so the package does not need to
# be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

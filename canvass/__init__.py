"""Record linkage and campaign response modelling on Spark.

Two customer files that share no id are linked, turned into features, used to train a
boosted-tree response model and scored into a target list. See the README for an overview.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

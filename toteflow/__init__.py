"""Warehouse fulfilment on Apache Spark: pack orders into totes, sync stock, report on deliveries."""

import sys

from pyspark import cloudpickle

# Pickle this package's Python UDFs by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""rillet: event-stream analytics on Spark DataFrames.

Windowed traffic metrics, top-N per window, watermark audits and late-data
routing, keyed timers, "A followed by B" sequence detection, change-log capture
and materialization, and the paths for running caller-written scalar, table,
aggregate and keyed functions.  Every operator is a function from DataFrame to
DataFrame; the jobs in :mod:`rillet.plans` bind them to concrete tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Python functions of this package that run inside tasks (pandas functions,
# table functions, keyed processors) are shipped with the task by value, so
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

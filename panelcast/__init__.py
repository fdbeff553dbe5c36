"""panelcast: feature engineering and forecasting for entity-by-day panels on Spark."""

import sys

from pyspark import cloudpickle

# Functions sent to Python workers (grouped Arrow passes, Arrow batch maps)
# travel by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

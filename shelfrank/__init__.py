"""Product recommendations on Spark: collaborative filtering on clicks, followed by title matching."""

import sys

from pyspark import cloudpickle

from shelfrank.params import Params, WordModelParams
from shelfrank.session import build_session
from shelfrank.sources.tables import Inputs, TableSource

__all__ = ["Inputs", "Params", "TableSource", "WordModelParams", "build_session"]

# Pickle the few executor-side helpers by value, so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

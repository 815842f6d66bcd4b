"""Aircraft telemetry on Spark: from ADS-B snapshot files to flights, fleets and emissions."""

import sys

from pyspark import cloudpickle

from wakeline.session import build_session
from wakeline.sources.archive import MirrorArchive, RetryingArchive, WebArchive
from wakeline.sources.dataset import Dataset
from wakeline.sources.lake import Lake

__all__ = [
    "Dataset",
    "Lake",
    "MirrorArchive",
    "RetryingArchive",
    "WebArchive",
    "build_session",
]

# Pickle the few helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Ship Python helpers with the tasks that call them.

The few operators that run Python on executors (decoding packed scanlines,
cutting outlines) register their module for pickling by value, so a cluster
needs no installed copy of this package on its workers.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_module(name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[name])

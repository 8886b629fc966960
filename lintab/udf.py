"""Shipping the library's Python task code to executors.

Functions run by ``mapInPandas`` and ``applyInPandas`` are pickled by value
for the modules registered here, so executors need NumPy and pandas but not
an installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when sent to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

"""Serialization support for running the library's Python helpers on executors that do not have it installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle the module's functions by value with each task, so executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

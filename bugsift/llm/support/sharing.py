"""Broadcast models to executors."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickledByValue:
    """Wrapper that unpickles to the wrapped value, even where the value's class is not installed."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size together with its code. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(model))

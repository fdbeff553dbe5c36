"""Fitting a model on a bounded sample inside one task."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Model = TypeVar("Model")


def fitted(sample: DataFrame, fit: Callable[[list, list], Model]) -> Model:
    """`fit(texts, targets)` over the two columns of `sample`, run on an executor.

    The sample's bound keeps the task small; only the model reaches the driver.  Rows come in
    a fixed order, so a repeated task gives the same model."""
    text, target = sample.columns

    def run(batches):
        texts, targets = [], []
        for batch in batches:
            texts += batch.column(0).to_pylist()
            targets += batch.column(1).to_pylist()
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(texts, targets))], pa.binary())], names=["model"])

    together = sample.repartition(1).sortWithinPartitions(F.xxhash64(text, target), text)
    made = together.mapInArrow(run, "model binary").first()
    return pickle.loads(made["model"]) if made else fit([], [])

"""Saving and loading the vocabulary and both classifiers as one unit.

The unit is written whole, then a ``_COMPLETE`` marker naming its parts is
created.  Loading requires the marker and every named part, so a unit with a
missing or half-written part is refused instead of being silently refitted.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from strata.sources import fs

MARKER = "_COMPLETE"
PARTS = ("CountVectorizerModel", "LogisticRegressionModel", "LogisticRegressionModel")


class IncompleteModelError(RuntimeError):
    pass


def save_unit(spark: SparkSession, unit: PipelineModel, path: str, n_train: int | None = None) -> None:
    """Write a unit, with the number of rows it was fitted on if that is known."""
    kinds = tuple(type(stage).__name__ for stage in unit.stages)
    if kinds != PARTS:
        raise IncompleteModelError(f"a model unit needs {PARTS}, got {kinds}")
    unit.write().save(path)
    fs.write_text(spark, f"{path}/{MARKER}", json.dumps({"parts": list(kinds), "n_train": n_train}))


def rows_fitted(spark: SparkSession, path: str) -> int | None:
    """The number of rows that a saved unit was fitted on, if it was saved with it."""
    return json.loads(fs.read_text(spark, f"{path}/{MARKER}") or "{}").get("n_train")


def load_unit(spark: SparkSession, path: str) -> PipelineModel:
    marker = fs.read_text(spark, f"{path}/{MARKER}")
    if marker is None:
        raise IncompleteModelError(f"no complete model unit at {path}")
    stages = fs.list_children(spark, f"{path}/stages")
    if len(stages) != len(json.loads(marker)["parts"]):
        raise IncompleteModelError(f"model unit at {path} is missing a part")
    unit = PipelineModel.load(path)
    kinds = tuple(type(stage).__name__ for stage in unit.stages)
    if kinds != PARTS:
        raise IncompleteModelError(f"model unit at {path} holds {kinds}")
    return unit

"""Versioned model storage: a directory keeps every saved version, and the latest one is active.

Each version is a standard `pyspark.ml` pipeline in its own subdirectory, committed by a small summary file that is
written last. An interrupted save therefore leaves the previous model active, and no save overwrites anything.
"""

import json
import uuid
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from newsdrift.sources import files


class FittedModel(NamedTuple):
    """A fitted pipeline and its training row count. `pipeline` is None if the training data was missing a class."""

    pipeline: PipelineModel | None
    n_train: int


def save_model(spark: SparkSession, location: str, model: FittedModel) -> int:
    """Save `model` as the latest version at `location` and return its version number."""
    pipeline_dir = model.pipeline and f"fit-{uuid.uuid4().hex}"
    if pipeline_dir:
        model.pipeline.save(f"{location}/{pipeline_dir}")
    version = _read_latest_summary(spark, location).get("version", 0) + 1
    summary = {"version": version, "n_train": model.n_train, "pipeline": pipeline_dir}
    files.create_text_file_atomically(
        spark, f"{location}/version-{version:08d}.json", json.dumps(summary)
    )
    return version


def load_model(spark: SparkSession, location: str) -> FittedModel:
    """Load the latest model at `location`. Raises FileNotFoundError if none was committed or it is corrupt."""
    summary = _read_latest_summary(spark, location)
    if not summary:
        raise FileNotFoundError(f"No completely saved model at {location}")
    try:
        pipeline = summary["pipeline"] and PipelineModel.load(
            f"{location}/{summary['pipeline']}"
        )
    except (Py4JJavaError, PySparkException) as error:
        raise FileNotFoundError(
            f"Files of the latest model at {location} are missing or damaged"
        ) from error
    return FittedModel(pipeline, summary["n_train"])


def _read_latest_summary(spark: SparkSession, location: str) -> dict:
    latest_path = files.find_last_glob_match(spark, f"{location}/version-*.json")
    return json.loads(files.read_text(spark, latest_path)) if latest_path else {}

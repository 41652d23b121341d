"""Saving and loading fitted pipelines in the shared workspace."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from dailycast.sources.workspace import path_exists


def save_model(model: PipelineModel, path: str) -> None:
    """Write a fitted pipeline, replacing an older copy at the same path."""
    model.write().overwrite().save(path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved pipeline; an absent model raises ``FileNotFoundError``."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no saved model at {path}")
    return PipelineModel.load(path)

"""Shared folders, checkpoints and connected components for the text operators."""

from __future__ import annotations

from pyspark.sql import SparkSession

from learnmart.operators.components import connected_components
from learnmart.session import ensure_checkpoint_dir
from learnmart.session import stored as keep

__all__ = ["connected_components", "keep", "shared_folder"]


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder, which the driver and all executors reach."""
    ensure_checkpoint_dir(spark)
    return spark.sparkContext.getCheckpointDir().rstrip("/")

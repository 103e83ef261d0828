"""Save and load fitted models, using one Parquet directory per DataFrame."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import SparkSession

Model = TypeVar("Model", bound=tuple)


def save_model(model: Model, path: str) -> Model:
    """Write each DataFrame of ``model`` under a new ``path`` and return the reloaded model."""
    saved_dfs = []
    for name, df in model._asdict().items():
        df.write.parquet(f"{path}/{name}")
        saved_dfs.append(
            df.sparkSession.read.schema(df.schema).parquet(f"{path}/{name}")
        )
    return type(model)(*saved_dfs)


def load_model(spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    """Load a model of type ``model_cls`` written by :func:`save_model`."""
    return model_cls(
        *[spark.read.parquet(f"{path}/{name}") for name in model_cls._fields]
    )

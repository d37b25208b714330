"""Tables that earlier runs may have saved."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_if_saved(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if no run has finished writing one."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None

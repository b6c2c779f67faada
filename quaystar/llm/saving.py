"""Save and load fitted models, so that new corpora can be scored without refitting."""

import io
from dataclasses import asdict
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


class Saveable:
    """Persistence mixin for dataclasses of NumPy arrays. Loading runs no code from the files."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new `folder` on any file system that Spark supports."""
        np.savez(archive := io.BytesIO(), **asdict(self))
        model_df = spark.createDataFrame(pa.table({"arrays": [archive.getvalue()]}))
        model_df.coalesce(1).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        archive = io.BytesIO(spark.read.parquet(folder).first().arrays)
        return cls(**np.load(archive, allow_pickle=False))

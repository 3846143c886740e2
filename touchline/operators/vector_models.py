"""Base of fitted models that rate blocks of numeric inputs with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class VectorModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``prediction`` to rows with a vector column ``features``; saved and loaded like any pipeline stage.

    ``weights`` holds everything learnt as (nested) lists by name.
    """

    weights = Param(Params._dummy(), "weights", "everything learnt, as lists by name")

    def __init__(self, **weights: np.ndarray):
        super().__init__()
        if weights:
            self._set(weights={name: np.asarray(w).tolist() for name, w in weights.items()})

    @staticmethod
    def rate(rows: np.ndarray, **weights: np.ndarray) -> np.ndarray:
        """One prediction for each row of inputs."""
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights, rate = {name: np.array(w) for name, w in self.getOrDefault("weights").items()}, self.rate

        @F.arrow_udf("double")
        def prediction(inputs: pa.Array) -> pa.Array:
            flat = inputs.flatten().to_numpy(zero_copy_only=False)
            return pa.array(rate(flat.reshape(len(inputs), -1), **weights), pa.float64())

        return dataset.withColumn("prediction", prediction(vector_to_array("features")))

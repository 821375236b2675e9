"""Pipeline stages that transform raw columns into features."""

from __future__ import annotations

from pyspark.ml import Estimator, Transformer
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, when

from shardlearn.functions.vectors import all_finite
from shardlearn.ml.base import GLOBAL_GROUP_KEY, KeyedStage, Stage, TableModel, param
from shardlearn.operators.encoding import CyclicalEncoding


class CyclicalEncoderModel(TableModel, KeyedStage, HasInputCols):
    """Adds ``<column>_sin`` and ``<column>_cos``, which are null for values or groups with no fitted encoding."""

    TABLES = ("grids", "ranks")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoding = CyclicalEncoding(self._keys(), **self.tables)
        return encoding.transform(self._keyed(dataset), *self.getInputCols()).drop(
            GLOBAL_GROUP_KEY
        )


class CyclicalEncoder(KeyedStage, Estimator, HasInputCols):
    """Encodes ``inputCols`` as angles: by rank for discrete columns, otherwise by position in the value range."""

    def _fit(self, dataset: DataFrame) -> CyclicalEncoderModel:
        fitted = CyclicalEncoding.fit(
            self._keyed(dataset), self._keys(), self.getInputCols()
        )
        return CyclicalEncoderModel.fitted_by(
            self, grids=fitted.grids, ranks=fitted.ranks
        )


class ArrayAssembler(Stage, Transformer, HasInputCols, HasOutputCol):
    """Assembles numeric ``inputCols`` into an array, which is null unless all values are finite. Supports streaming."""

    elementType = param(
        "elementType",
        "the type that the values are rounded to",
        TypeConverters.toString,
    )
    DEFAULTS = {"outputCol": "features", "elementType": "float"}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = array(
            *[
                col(name).cast(self.getOrDefault("elementType"))
                for name in self.getInputCols()
            ]
        )
        return dataset.withColumn(self.getOutputCol(), when(all_finite(values), values))

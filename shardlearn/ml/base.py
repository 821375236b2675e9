"""Base classes for pipeline stages: keyword parameters, group keys and table-backed model persistence."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any, ClassVar, Self

from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Constant group key column used when keyCols is empty.
GLOBAL_GROUP_KEY = "_all_rows"


def param(name: str, doc: str, converter: Callable[[Any], Any]) -> Param:
    """Declare a class-level ``Param``."""
    return Param(Params._dummy(), name, doc, converter)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A stage that takes its parameters as constructor keyword arguments. Each class declares its own ``DEFAULTS``."""

    DEFAULTS: ClassVar[Mapping[str, Any]] = {}

    def __init__(self, **values: Any):
        super().__init__()
        for base in reversed(type(self).__mro__):
            self._setDefault(**vars(base).get("DEFAULTS", {}))
        self.setParams(**values)

    def setParams(self, **values: Any) -> Self:
        """Set parameters by name."""
        return self._set(**values)


class KeyedStage(Stage):
    """A stage that processes each group of rows independently."""

    keyCols = param(
        "keyCols",
        "the columns whose every value gets its own model",
        TypeConverters.toListString,
    )
    DEFAULTS = {"keyCols": []}

    def _keys(self) -> list[str]:
        return self.getOrDefault("keyCols") or [GLOBAL_GROUP_KEY]

    def _keyed(self, dataset: DataFrame) -> DataFrame:
        return (
            dataset
            if self.getOrDefault("keyCols")
            else dataset.withColumn(GLOBAL_GROUP_KEY, lit(0))
        )


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        for name, table in self.instance.tables.items():
            table.write.parquet(f"{path}/{name}")
        # Write the metadata last, so that a partially written model cannot be loaded.
        super().saveImpl(path)


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> TableModel:
        model = super().load(path)
        model.tables = {
            name: self.sparkSession.read.parquet(f"{path}/{name}")
            for name in model.TABLES
        }
        return model


class TableModel(Stage, Model):
    """A model backed by the ``tables`` named in ``TABLES``, which are saved as Parquet alongside its parameters."""

    TABLES: ClassVar[tuple[str, ...]]
    tables: dict[str, DataFrame]

    @classmethod
    def fitted_by(cls, estimator: Stage, **tables: DataFrame) -> Self:
        """Create a model from an estimator's parameters and the given tables."""
        model = estimator._copyValues(cls())._resetUid(estimator.uid)
        model.tables = tables
        return model

    def write(self) -> DefaultParamsWriter:
        """Return the writer used by ``save``."""
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return the reader used by ``load``."""
        return _TableReader(cls)

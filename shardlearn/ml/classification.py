"""Classification pipeline stages. Features may be numeric arrays or Spark ML vectors.

Fitting drops rows with a null key, a null label or non-finite features. Transforming preserves every input row and
column, and outputs nulls where the features are not all finite or the group has no model.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasSeed,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    size,
    sort_array,
)

from shardlearn.functions.vectors import all_finite
from shardlearn.ml.base import GLOBAL_GROUP_KEY, KeyedStage, TableModel, param
from shardlearn.operators import templates
from shardlearn.operators.cascade import scoring
from shardlearn.operators.cascade.training import (
    BINARY_TRAINING,
    Training,
    grow,
    loss_history,
)
from shardlearn.operators.svm import multiclass
from shardlearn.operators.svm.kernels import Kernel, SvmSettings
from shardlearn.plans.skew import Lookup
from shardlearn.plans.storage import checkpoint


class _BaseClassifier(KeyedStage, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    idCol = param(
        "idCol",
        "a unique integer column that orders the training rows, if any",
        TypeConverters.toString,
    )

    def _features(self, dataset: DataFrame) -> Column:
        features = col(self.getFeaturesCol())
        is_vector = isinstance(dataset.select(features).schema[0].dataType, VectorUDT)
        return (vector_to_array(features) if is_vector else features).alias("features")

    def _training_rows(self, dataset: DataFrame) -> DataFrame:
        row_id = (
            col(self.getOrDefault("idCol"))
            if self.isDefined("idCol")
            else monotonically_increasing_id()
        )
        columns = (
            row_id.cast("long").alias("row_id"),
            self._features(dataset),
            col(self.getLabelCol()).alias("label"),
        )
        rows = self._keyed(dataset).select(*self._keys(), *columns)
        return checkpoint(
            rows.dropna(subset=[*self._keys(), "label"]).filter(all_finite("features"))
        )


class _BaseClassificationModel(TableModel, _BaseClassifier):
    @abstractmethod
    def _score(self, rows: DataFrame) -> DataFrame:
        """Return ``row_id`` and the output columns, given the group keys, ``row_id`` and finite ``features``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        with_ids = checkpoint(
            self._keyed(dataset).withColumn("_row_id", monotonically_increasing_id())
        )
        rows = with_ids.select(
            *self._keys(), col("_row_id").alias("row_id"), self._features(dataset)
        )
        scored = self._score(rows.filter(all_finite("features"))).withColumnRenamed(
            "row_id", "_row_id"
        )
        if conflicting_cols := sorted(set(scored.columns) & set(dataset.columns)):
            raise ValueError(
                f"the input already has the output columns {', '.join(conflicting_cols)}"
            )
        return with_ids.join(scored, "_row_id", "left").drop(
            "_row_id", GLOBAL_GROUP_KEY
        )


class _CascadeParams(_BaseClassifier, HasProbabilityCol, HasSeed):
    numUnits = param(
        "numUnits",
        "the hidden units to grow, one after the other",
        TypeConverters.toInt,
    )
    transfer = param(
        "transfer",
        "the function of the hidden units: sigmoid or tanh",
        TypeConverters.toString,
    )
    maxIter = param(
        "maxIter", "the most epochs in each phase of training", TypeConverters.toInt
    )
    stepSize = param("stepSize", "the learning rate", TypeConverters.toFloat)
    tol = param(
        "tol",
        "a phase ends when its last five losses differ by at most this share",
        TypeConverters.toFloat,
    )
    DEFAULTS = {
        "numUnits": 2,
        "transfer": "sigmoid",
        "maxIter": BINARY_TRAINING.max_epochs,
        "stepSize": BINARY_TRAINING.learning_rate,
        "tol": BINARY_TRAINING.min_change,
        "seed": 0,
    }


class CascadeModel(_BaseClassificationModel, _CascadeParams):
    """Adds the predicted label and a map from each of the group's labels to its probability."""

    TABLES = ("networks",)

    def lossHistory(self) -> DataFrame:
        """Return each group's losses for every training phase."""
        return loss_history(self.tables["networks"], self.getOrDefault("keyCols"))

    def _score(self, rows: DataFrame) -> DataFrame:
        networks = self.tables["networks"]
        keys = self._keys()
        scored = Lookup(networks.select(*keys, "classes"), keys).join(
            scoring.score(rows, networks, keys)
        )
        class_probs_sql = "if(size(classes) = 2, array(1 - probabilities[0]) || probabilities, probabilities)"
        return scored.select(
            "row_id",
            map_from_arrays("classes", expr(class_probs_sql)).alias(
                self.getProbabilityCol()
            ),
            expr("classes[least(prediction, size(classes) - 1)]").alias(
                self.getPredictionCol()
            ),
        )


class CascadeClassifier(_CascadeParams, Estimator):
    """Fits a cascade network on labels of any orderable type. Boolean labels are two classes even if one is absent."""

    def _fit(self, dataset: DataFrame) -> CascadeModel:
        rows = self._training_rows(dataset)
        keys = self._keys()
        get_param = self.getOrDefault
        classes = (
            lit([False, True])
            if ("label", "boolean") in rows.dtypes
            else sort_array(collect_set("label"))
        )
        n_features = F.max(size("features")).alias("n_features")
        groups = Lookup(
            rows.groupBy(*keys).agg(
                n_features, classes.alias("classes"), size(classes).alias("n_classes")
            ),
            keys,
        )
        # If a group has only one class, encode it as the positive class of a single output.
        label_index = expr(
            "if(size(classes) = 1, 1, array_position(classes, label) - 1)"
        )
        encoded = groups.join(rows).withColumn("label", label_index)
        shapes = groups.table
        settings = Training(
            get_param("maxIter"), get_param("stepSize"), min_change=get_param("tol")
        )
        networks = grow(
            encoded,
            shapes,
            keys,
            get_param("numUnits"),
            settings,
            transfer=get_param("transfer"),
            seed=self.getSeed(),
        )
        return CascadeModel.fitted_by(self, networks=checkpoint(groups.join(networks)))


class _SvmParams(_BaseClassifier):
    kernel = param("kernel", "linear, rbf, poly or sigmoid", TypeConverters.toString)
    gamma = param("gamma", "the scale of the kernel's argument", TypeConverters.toFloat)
    degree = param("degree", "the power of a polynomial kernel", TypeConverters.toInt)
    coef0 = param(
        "coef0", "the offset of a polynomial or sigmoid kernel", TypeConverters.toFloat
    )
    cost = param(
        "cost",
        "the cost of each unit by which a row falls short of the margin",
        TypeConverters.toFloat,
    )
    decisionsCol = param(
        "decisionsCol",
        "the output column of the decision values",
        TypeConverters.toString,
    )
    maxError = param(
        "maxError",
        "if set, radial decisions skip distant vectors within this",
        TypeConverters.toFloat,
    )
    DEFAULTS = {
        "kernel": "rbf",
        "gamma": 2.0,
        "degree": 1,
        "coef0": 0.0,
        "cost": 1.0,
        "decisionsCol": "decisions",
    }


class SvmModel(_BaseClassificationModel, _SvmParams):
    """Adds the predicted label and a decision value per label pair, where positive values favour the higher label."""

    TABLES = ("terms",)

    def _score(self, rows: DataFrame) -> DataFrame:
        output_cols = {
            "decisions": self.getOrDefault("decisionsCol"),
            "prediction": self.getPredictionCol(),
        }
        max_error = (
            self.getOrDefault("maxError") if self.isDefined("maxError") else None
        )
        predictions = multiclass.vote(
            rows, self.tables["terms"], self._keys(), max_error
        )
        return predictions.select(
            "row_id", *[col(name).alias(alias) for name, alias in output_cols.items()]
        )


class SvmClassifier(_SvmParams, Estimator):
    """Fits one-vs-one kernel SVMs on labels of any orderable type."""

    def _fit(self, dataset: DataFrame) -> SvmModel:
        kernel = Kernel(*map(self.getOrDefault, ("kernel", "gamma", "degree", "coef0")))
        settings = SvmSettings(kernel, self.getOrDefault("cost"))
        fitted = multiclass.fit_pairs(
            self._training_rows(dataset), self._keys(), settings
        )
        return SvmModel.fitted_by(self, terms=checkpoint(fitted.models()))


class _HopfieldParams(_BaseClassifier):
    threshold = param(
        "threshold", "the intensity from which a pixel is on", TypeConverters.toFloat
    )
    updatesCol = param(
        "updatesCol",
        "the output column of the number of updates made",
        TypeConverters.toString,
    )
    DEFAULTS = {"featuresCol": "pixels", "threshold": 0.5, "updatesCol": "n_updates"}


class HopfieldModel(_BaseClassificationModel, _HopfieldParams):
    """Predicts the label of the template that each greyscale image converges to, or null if none matches."""

    TABLES = ("templates",)

    def _score(self, rows: DataFrame) -> DataFrame:
        images = rows.withColumnRenamed("features", "pixels")
        threshold = self.getOrDefault("threshold")
        output_cols = {
            "n_updates": self.getOrDefault("updatesCol"),
            "prediction": self.getPredictionCol(),
        }
        predictions = templates.classify_groups(
            images, self.tables["templates"], self._keys(), threshold
        )
        return predictions.select(
            "row_id", *[col(name).alias(alias) for name, alias in output_cols.items()]
        )


class HopfieldClassifier(_HopfieldParams, Estimator):
    """Stores the binarised mean image of each label in a Hopfield network."""

    def _fit(self, dataset: DataFrame) -> HopfieldModel:
        images = self._training_rows(dataset).withColumnsRenamed(
            {"row_id": "image_id", "features": "pixels"}
        )
        fitted = templates.fit_group_templates(
            images, self._keys(), self.getOrDefault("threshold")
        )
        return HopfieldModel.fitted_by(self, templates=checkpoint(fitted))

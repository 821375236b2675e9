"""Template-based image classification using class means, Hopfield recall and exact matching."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from shardlearn.functions.arrow import (
    Columns,
    columns_to_dict,
    from_bit_matrix,
    to_bit_matrix,
    to_matrix,
    to_vector,
)
from shardlearn.functions.images import to_bit_string
from shardlearn.operators.batches import REST_LABEL, select_labels
from shardlearn.operators.hopfield import HopfieldMemory
from shardlearn.operators.metrics import with_accuracy
from shardlearn.plans.skew import salted_join
from shardlearn.plans.tasks import (
    Tiling,
    local_table,
    map_batches,
    build_output_schema,
    without,
)

# The prediction for an image that matches no template. Intentionally the same as the rest class label.
NO_MATCH = REST_LABEL
MODEL_SCHEMA = "model int, labels array<int>, threshold double, classes array<int>, templates array<string>"


def pixel_sums(images_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``total``, ``n_images`` and ``first_image_id`` by ``label`` and pixel ``position``.

    Supports streaming DataFrames.
    """

    def sum_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        grouped = batch.select(group_cols).to_pandas().groupby(group_cols, dropna=False)
        for group in map(batch.take, grouped.indices.values()):
            stats = {
                "n_images": group.num_rows,
                "image_id": to_vector(group["image_id"]).min(),
            }
            yield {
                **columns_to_dict(group[:1]),
                **stats,
                "totals": to_matrix(group["pixels"]).sum(axis=0, keepdims=True),
            }

    group_cols = [*keys, "label", "size"]
    sized_df = images_df.select(
        *keys, "label", "image_id", "pixels", size("pixels").alias("size")
    )
    schema = build_output_schema(
        sized_df, [*keys, "label", "image_id"], "n_images long, totals array<double>"
    )
    pixels_df = map_batches(sized_df, sum_batch, schema).select(
        "*", posexplode("totals").alias("position", "total")
    )
    return pixels_df.groupBy(*keys, "label", "position").agg(
        F.sum("total").alias("total"),
        F.sum("n_images").alias("n_images"),
        F.min("image_id").alias("first_image_id"),
    )


def class_sums(sums_df: DataFrame) -> DataFrame:
    """Aggregate :func:`pixel_sums` into one row per label, with the summed image as ``totals``."""
    sorted_pixels = sort_array(collect_list(struct("position", "total")))
    return sums_df.groupBy(*without(sums_df, "position", "total")).agg(
        sorted_pixels["total"].alias("totals")
    )


def class_means(sums_df: DataFrame) -> DataFrame:
    """Aggregate :func:`pixel_sums` into one row per label, with the mean image as ``pixels``."""
    mean = transform("totals", lambda total: (total / col("n_images")).cast("float"))
    return class_sums(sums_df).withColumn("pixels", mean).drop("totals")


def match(images_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Left join images to templates on ``bits``, adding ``matched``, ``template_id`` and ``prediction``.

    ``templates_df`` has ``bits``, ``template_id`` and ``label``, and is deduplicated on ``bits`` by keeping the
    highest id. Both sides may be large and heavily skewed on the join key.
    """
    deduplicated_df = templates_df.groupBy("bits").agg(
        F.max("template_id").alias("template_id"),
        max_by("label", "template_id").alias("prediction"),
    )
    return salted_join(images_df, deduplicated_df, ["bits"], "left").withColumns(
        {
            "matched": col("template_id").isNotNull(),
            "prediction": coalesce("prediction", lit(NO_MATCH)),
        }
    )


@dataclass(frozen=True)
class TemplateModel:
    """A Hopfield classifier for images with the given ``labels``, where ``REST_LABEL`` represents all other labels.

    ``templates`` are the mean images of ``classes``, binarised at ``threshold``, in order of first appearance.
    """

    labels: Sequence[int]
    threshold: float
    classes: Sequence[int]
    templates: Sequence[str]

    def _bits(self, n_pixels: int) -> np.ndarray:
        return (
            to_bit_matrix(pa.array(self.templates))
            if self.templates
            else np.empty((0, n_pixels), bool)
        )

    def memory(self, n_pixels: int) -> HopfieldMemory:
        """Build a Hopfield memory that stores the templates, each of length ``n_pixels``."""
        return HopfieldMemory.of(self._bits(n_pixels))

    def classify(self, pixels: np.ndarray) -> Columns:
        """Run Hopfield recall on each greyscale image and predict the class of the matching template.

        If several templates are identical, the last one is used.
        """
        n_pixels = pixels.shape[1]
        recalled = self.memory(n_pixels).recall(pixels >= self.threshold)
        prediction = np.full(len(pixels), NO_MATCH)
        matched = np.zeros(len(pixels), bool)
        for label, template in zip(self.classes, self._bits(n_pixels)):
            is_match = (recalled.states == template).all(axis=1)
            prediction[is_match] = label
            matched |= is_match
        return {
            "prediction": prediction,
            "matched": matched,
            "n_updates": recalled.n_updates,
        }


def _build_model(
    sums: Sequence[Row], labels: Sequence[int], threshold: float
) -> TemplateModel:
    rows_by_class: dict[int, list[Row]] = {}
    for row in sums:
        class_label = row.label if row.label in labels else REST_LABEL
        if class_label in labels:
            rows_by_class.setdefault(class_label, []).append(row)
    means = [
        np.sum([row.totals for row in rows], axis=0) / sum(row.n_images for row in rows)
        for rows in rows_by_class.values()
    ]
    templates = (
        from_bit_matrix(np.array(means) >= threshold).to_pylist() if means else []
    )
    return TemplateModel(list(labels), float(threshold), list(rows_by_class), templates)


def fit_models(
    train_df: DataFrame, variants: Sequence[tuple[Sequence[int], float]]
) -> list[TemplateModel]:
    """Fit one model per ``(labels, threshold)`` pair in a single pass over ``train_df``.

    Only one summed image per label in ``variants`` is collected to the driver.
    """
    all_labels = sorted({label for labels, _ in variants for label in labels})
    sums = class_sums(pixel_sums(select_labels(train_df, all_labels))).collect()
    sums.sort(key=lambda row: row.first_image_id)
    return [_build_model(sums, labels, threshold) for labels, threshold in variants]


def models_to_table(spark: SparkSession, models: Sequence[TemplateModel]) -> DataFrame:
    """Serialise models to a DataFrame that can be saved."""
    rows = [{"model": index, **asdict(model)} for index, model in enumerate(models)]
    return local_table(spark, rows, MODEL_SCHEMA)


def models_from_table(models_df: DataFrame) -> list[TemplateModel]:
    """Deserialise models from the output of :func:`models_to_table`."""
    rows = sorted(models_df.collect(), key=lambda row: row.model)
    return [
        TemplateModel(row.labels, row.threshold, row.classes, row.templates)
        for row in rows
    ]


def classify(images_df: DataFrame, model: TemplateModel) -> DataFrame:
    """Replace ``pixels`` with ``prediction``, ``matched`` and ``n_updates``. Supports streaming DataFrames."""
    schema = build_output_schema(
        images_df,
        without(images_df, "pixels"),
        "prediction int, matched boolean, n_updates int",
    )
    return map_batches(
        images_df,
        lambda batch: [
            columns_to_dict(batch) | model.classify(to_matrix(batch["pixels"]))
        ],
        schema,
    )


def fit_group_templates(
    images_df: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Compute the binarised mean image (``bits``) and ``first_image_id`` for each group and ``label``."""
    bits = to_bit_string(
        transform("totals", lambda total: total / col("n_images")), threshold
    )
    return class_sums(pixel_sums(images_df, keys)).select(
        *keys, "label", "first_image_id", bits.alias("bits")
    )


def classify_groups(
    images_df: DataFrame, templates_df: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Classify images as in :func:`classify`, using each group's templates from :func:`fit_group_templates`.

    Labels may be of any type. Unmatched images get a null prediction.
    """

    def classify_tile(batch: pa.RecordBatch, templates: pa.Table) -> Iterator[Columns]:
        templates, indices = templates.sort_by("first_image_id"), range(
            templates.num_rows
        )
        model = TemplateModel(
            indices, threshold, indices, templates["bits"].to_pylist()
        )
        result = model.classify(to_matrix(batch["pixels"]))
        matched_indices = pa.array(result["prediction"], mask=~result["matched"])
        yield columns_to_dict(batch) | result | {
            "prediction": templates["label"].take(matched_indices)
        }

    result_fields = build_output_schema(
        templates_df.withColumnRenamed("label", "prediction"),
        ["prediction"],
        "matched boolean, n_updates int",
    )
    schema = build_output_schema(images_df, without(images_df, "pixels"), result_fields)
    return Tiling(images_df, templates_df, keys, split_held=False).map(
        classify_tile, schema
    )


def confusion_counts(
    images_df: DataFrame, models: Sequence[TemplateModel]
) -> DataFrame:
    """Count ``n_images`` by ``model`` (its index), ``split``, ``label``, ``prediction`` and ``matched``.

    Each model is evaluated on the images with its labels. All models share one pass, and only counts are shuffled.
    """

    def classify_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        pixels = to_matrix(batch["pixels"])
        labels = to_vector(batch["label"])
        for index, model in enumerate(models):
            classes = np.where(np.isin(labels, model.labels), labels, REST_LABEL)
            mask = np.isin(classes, model.labels)
            result = model.classify(pixels if mask.all() else pixels[mask])
            yield {
                "model": index,
                "split": batch["split"].filter(mask),
                "label": classes[mask],
                **result,
            }

    schema = build_output_schema(
        images_df, ["split", "label"], "model int, prediction int, matched boolean"
    )
    results_df = map_batches(
        images_df.select("split", "label", "pixels"), classify_batch, schema
    )
    return results_df.groupBy("model", "split", "label", "prediction", "matched").agg(
        count("*").alias("n_images")
    )


def accuracy_by_split(counts_df: DataFrame) -> DataFrame:
    """Compute ``n_images``, ``n_matched``, ``n_correct`` and ``accuracy`` per model and split.

    ``counts_df`` is the output of :func:`confusion_counts`.
    """
    totals_df = counts_df.groupBy("model", "split").agg(
        F.sum("n_images").alias("n_images"),
        expr("sum(if(matched, n_images, 0))").alias("n_matched"),
        expr("sum(if(prediction = label, n_images, 0))").alias("n_correct"),
    )
    return with_accuracy(totals_df, "n_images")

"""Tests for the ML pipeline stages: a saved and reloaded pipeline must match the output of the equivalent job."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from shardlearn.jobs import hopfield, inputs, networks, svm
from shardlearn.ml import (
    ArrayAssembler,
    CascadeClassifier,
    CyclicalEncoder,
    HopfieldClassifier,
    SvmClassifier,
)
from shardlearn.sources.instances import (
    DATASET_KEYS,
    MULTICLASS_CONDITION,
    BINARY_CONDITION,
    Catalogue,
)
from shardlearn.sources.readings import LEVELS
from shardlearn.sources.tables import read_table
from tests.brute_force import CascadeNetwork
from tests.support import table, to_pandas


@pytest.fixture
def reloaded(tmp_path):
    """Return a function that fits a pipeline of the given stages, then saves and reloads the model."""

    def fit_and_reload(train_df, *stages):
        Pipeline(stages=list(stages)).fit(train_df).save(str(tmp_path / "model"))
        return PipelineModel.load(str(tmp_path / "model"))

    return fit_and_reload


def test_cascade_pipeline_matches_job(tables, reloaded):
    catalogue = Catalogue(tables.spark, tables.folder, BINARY_CONDITION)
    stage = CascadeClassifier(keyCols=DATASET_KEYS, idCol="row_id", labelCol="is_one")
    model = reloaded(catalogue.train().selectExpr("*", "label = 1 AS is_one"), stage)
    scored = to_pandas(
        model.transform(catalogue.test()).selectExpr(
            "*", "probability[true] AS of_one"
        ),
        "row_id",
    )
    expected = tables.run(networks.cascade_fit_binary, "instance_id")
    np.testing.assert_allclose(scored.of_one, expected.probability, atol=1e-9)
    assert (
        list(scored.prediction) == list(expected.prediction)
        and model.stages[0].uid == stage.uid
    )
    assert (
        model.stages[0]
        .lossHistory()
        .groupBy(*DATASET_KEYS)
        .count()
        .filter("count != 4")
        .isEmpty()
    )


def test_svm_pipeline_matches_job(tables, reloaded):
    catalogue = Catalogue(tables.spark, tables.folder, MULTICLASS_CONDITION)
    model = reloaded(
        catalogue.train(), SvmClassifier(keyCols=DATASET_KEYS, idCol="row_id")
    )
    scored = to_pandas(model.transform(catalogue.test()), "row_id")
    assert list(scored.prediction) == list(
        tables.run(svm.svm_fit_multiclass, "instance_id").prediction
    )
    approx = to_pandas(
        model.stages[0].setParams(maxError=0.01).transform(catalogue.test()), "row_id"
    )
    np.testing.assert_allclose(
        np.concatenate(approx.decisions),
        np.concatenate(scored.decisions),
        rtol=0,
        atol=0.01,
    )


def test_hopfield_pipeline_matches_job(tables, reloaded):
    digits_df = inputs.usable_digits(tables.spark, tables.folder).filter(
        "label IN (8, 2)"
    )
    model = reloaded(
        digits_df.filter("split = 'train'"), HopfieldClassifier(idCol="image_id")
    )
    scored = model.transform(digits_df).drop("pixels").toPandas()
    for row in tables.run(hopfield.hopfield_digit_accuracy, "split").itertuples():
        subset = scored[scored.split == row.split]
        assert (
            len(subset),
            subset.prediction.count(),
            (subset.prediction == subset.label).sum(),
        ) == row[2:5]


@pytest.mark.parametrize("classifier", [CascadeClassifier, SvmClassifier])
def test_handles_string_labels_and_unscorable_rows(spark, reloaded, classifier):
    schema = "site string, hour int, label string"
    regular_rows = [
        ("north", hour, ["night", "day", "evening"][hour // 8])
        for hour in range(0, 24, 2)
    ] * 5
    edge_case_rows = [
        ("south", 1, "night"),
        ("north", None, "day"),
        ("north", 2, None),
        (None, 2, "day"),
    ]
    stages = [
        CyclicalEncoder(keyCols=["site"], inputCols=["hour"]),
        ArrayAssembler(inputCols=["hour_sin", "hour_cos"]),
        classifier(keyCols=["site"]),
    ]
    cases = [("north", 12, "day")] * 2 + [
        ("north", 20, "evening"),
        ("south", 1, "night"),
    ]
    cases += [
        ("north", 3, None),
        ("north", None, None),
        ("west", 2, None),
        (None, 2, None),
    ]
    model = reloaded(table(spark, schema, regular_rows + edge_case_rows), *stages)
    scored = model.transform(
        table(spark, schema, cases).selectExpr("*", "map(1, 2) AS row_id")
    )
    assert [
        row.prediction == row.label and row.row_id == {1: 2} for row in scored.collect()
    ] == [True] * len(cases)
    with pytest.raises(ValueError, match="already has"):
        model.stages[-1].transform(scored)


def test_classifier_works_with_spark_ml_stages_and_tuning(spark):
    points_df = spark.range(300).selectExpr(
        "id / 300 AS x", "double(id DIV 50 % 2) AS label"
    )
    classifier = SvmClassifier(cost=100)
    search = TrainValidationSplit(
        estimator=Pipeline(
            stages=[VectorAssembler(inputCols=["x"], outputCol="features"), classifier]
        ),
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(classifier.gamma, [0.01, 200])
        .build(),
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        seed=0,
    ).fit(points_df)
    assert (
        search.bestModel.stages[-1].getOrDefault("gamma") == 200
        and max(search.validationMetrics) > 0.9
    )


def test_streams_are_scored_by_model_trained_on_first_half(tables, tmp_path):
    result = tables.run(
        networks.stream_train_then_score, ["stream_id", "seq"], output=str(tmp_path)
    )
    saved_networks = (
        PipelineModel.load(f"{tmp_path}/model").stages[-1].tables["networks"].collect()
    )
    is_finite = " AND ".join(
        f"isfinite(try_cast({name} AS float))" for name in ["c2", *LEVELS]
    )
    streams = tables.query(
        f"SELECT DISTINCT * FROM stream_readings WHERE {is_finite} ORDER BY seq"
    ).groupby("stream_id")
    expected = []
    for network in sorted(saved_networks):
        readings = streams.get_group(network.stream_id)
        train = readings[: (len(readings) + 1) // 2]
        test = readings[(len(readings) + 1) // 2 :]
        days = np.unique(train.c2[train.label.isin([0, 1])])
        assert network.n_rows == train.label.isin([0, 1]).sum()
        angles = np.where(
            test.c2.isin(days),
            2 * np.pi * np.searchsorted(days, test.c2) / len(days),
            np.nan,
        )
        features = np.column_stack(
            [np.sin(angles), np.cos(angles), test[LEVELS]]
        ).astype(np.float32)
        _, probabilities = CascadeNetwork(
            network.hidden_units, network.output_units
        ).forward(features)
        expected.append(test.assign(probability=probabilities[:, 0]))
    columns = ["stream_id", "seq", "label", "probability"]
    np.testing.assert_allclose(result[columns], pd.concat(expected)[columns], atol=1e-9)
    scored = result.dropna(subset="features")
    assert list(scored.index) == list(result.prediction.dropna().index)
    assert (scored.prediction == scored.label).mean() > 0.67

    raw_df = read_table(tables.spark, tables.folder, "stream_readings").drop("label")
    rescored_df = networks.stream_train_then_score(
        tables.spark, "/nowhere", model=f"{tmp_path}/model", readings=raw_df
    )
    joined = result.merge(rescored_df.toPandas(), how="left", on=["stream_id", "seq"])
    np.testing.assert_array_equal(joined.probability_x, joined.probability_y)

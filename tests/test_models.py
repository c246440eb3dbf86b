"""Held-out quality of the models: AUC of the breach classifier, MAE of the hours regressor."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from slaclock import jobs
from slaclock.operators import models


@pytest.fixture(scope="module")
def rows(spark, sf01):
    data, _, _ = jobs._model_inputs(spark, sf01)
    return data


def test_breach_classifier_auc(rows):
    model = models.fit_breach_classifier(rows.where(~models.is_holdout()))
    scored = models.breach_probability(model, rows.where(models.is_holdout())).withColumn(
        "label", (~F.col("sla_met")).cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="breach_probability", labelCol="label").evaluate(scored)
    assert auc >= 0.65
    assert scored.where((F.col("breach_probability") < 0) | (F.col("breach_probability") > 1)).count() == 0


def test_regressor_beats_priority_median(rows):
    train, test = rows.where(~models.is_holdout()), rows.where(models.is_holdout())
    predicted = models.CellMedianRegressor().fit(train).predict(test)
    mae = predicted.agg(F.avg(F.abs(F.col("predicted_hours") - F.col("resolution_hours")))).first()[0]
    medians = train.groupBy("priority").agg(F.median("resolution_hours").alias("m"))
    overall = train.agg(F.median("resolution_hours")).first()[0]
    base = (test.join(medians, test["priority"].eqNullSafe(medians["priority"]), "left")
            .agg(F.avg(F.abs(F.coalesce(F.col("m"), F.lit(overall)) - F.col("resolution_hours")))).first()[0])
    assert mae < base
    assert predicted.where(F.col("predicted_hours") < 0).count() == 0
    assert predicted.count() == test.count()


def test_model_rows_read_no_free_text(spark, sf01):
    current = jobs._model_inputs(spark, sf01)[1]
    assert "description" not in current._jdf.queryExecution().executedPlan().toString()


def test_clusters_are_fitted_on_stored_profiles(spark, sf01):
    """The result reads one row per analyst and does not build Gold again."""
    clusters = jobs.analyst_workload_clusters(spark, sf01)
    assert "issue_records" not in "".join(clusters.inputFiles())

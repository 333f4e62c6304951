"""Linear classifiers send weights to the tasks, not fitted models."""

import random

import pytest

from tessera.plans.digits import DIM, linear_svm, logistic


@pytest.mark.parametrize("fit", [linear_svm, logistic])
def test_predictions_hold_no_fitted_model(spark, fit):
    rng = random.Random(1)
    rows = [(i, i % 3, [float(rng.randint(0, 9) + 200 * (p % 3 == i % 3)) for p in range(DIM)]) for i in range(30)]
    digits = spark.createDataFrame(rows, "vec_id long, label int, pixels array<double>")
    predicted = fit(digits, digits)
    assert "UDF(" not in predicted._jdf.queryExecution().optimizedPlan().toString()
    assert all(r.prediction == r.label for r in predicted.collect())

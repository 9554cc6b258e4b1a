"""Jobs that try to better the models, against predictions made one by one."""

from __future__ import annotations

import statistics

import pytest
from pyspark.ml.linalg import Vectors
from nudgescope.models.classifiers import fit_classifiers, load_model
from nudgescope.models.features import vocabulary_of


def _f1(rows) -> float:
    hits = sum(r["label"] == r["predicted"] == 1 for r in rows)
    return 2 * hits / max(sum(r["label"] + r["predicted"] for r in rows), 1)


@pytest.mark.parametrize("classes", [[0, 1], ["a", "b", "c"]])
def test_a_costly_class_counts_like_repeated_rows(spark, classes):
    n, names = len(classes), ["Logistic Regression"]
    rows = [(i, Vectors.sparse(4, {i % n: 1.0, 3: (i % 5) / 5}), classes[i % n if i % 7 else 0]) for i in range(60)]
    repeated = rows + [(i + 100 * k, x, y) for i, x, y in rows if y == classes[1] for k in (1, 2)]

    def shares(data, settings):
        model = fit_classifiers(names, spark.createDataFrame(data, ["id", "features", "label"]), classes, "id", settings=settings)[names[0]]
        scored = model.transform(spark.createDataFrame(rows, ["id", "features", "label"])).orderBy("id").collect()
        return [x for r in scored for x in r["probability"]]

    # With two classes the loss is averaged over the total weight, while the penalty follows the number of rows.
    scale = len(repeated) / len(rows) if n == 2 else 1.0
    assert shares(rows, {"class_costs": [1.0, 3.0, 1.0][:n], "lr_c": scale}) == pytest.approx(shares(repeated, {}), abs=2e-3)

"""Trees that only keep and visit values other than 0."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from cohortlens.operators import models as md

WIDTH = 5_000


@pytest.fixture(scope="module")
def rows(spark):
    # Made up for the test: positives have more than 2 of feature 7 or less than 0 of feature 4321; 60 others are noise.
    draw = np.random.default_rng(1)
    data = []
    for npi in range(900):
        cells = {int(f): float(draw.integers(1, 9)) for f in draw.choice(np.arange(10, 70), 5, replace=False)}
        cells[7], cells[4321] = float(npi % 5), float(npi % 7 - 1)
        label = float(cells[7] > 2 or cells[4321] < 0)
        vector = Vectors.sparse(WIDTH, cells)
        data.append((npi, label, Vectors.dense(vector.toArray()) if npi % 300 == 0 else vector))
    return spark.createDataFrame(data, ["npi", "label", "features"]).cache()


def test_votes_follow_every_split(rows):
    model = md.SparseForest(trees=3).fit(rows)
    bins, trees = model.bins, model.trees
    for r in model.votes(rows.where("npi < 40")).collect():
        table = r["features"].toArray()
        places = bins.place(np.arange(WIDTH), table)
        for root, said in zip(trees.roots, r["votes"]):
            at = np.array([root])
            while trees.nodes.child[at[0]]:
                at = trees.nodes.move(at, np.zeros(np.count_nonzero(table), int), places[table != 0])
            assert trees.value[at[0]] == said

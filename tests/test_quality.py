"""Held-out and training quality of the fitted models on the sf0.01 tables."""

from __future__ import annotations

import os

import numpy as np
import pytest
from ratewise.plans import fm_jobs


@pytest.fixture(scope="module")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _bias_only_rmse(train, test, clip=True):
    """Least-squares biases (alternating exact updates) fitted on ``train``, RMSE on ``test``."""
    b0 = train.rating.mean()
    bu, bi = {}, {}
    for _ in range(30):
        r = train.rating - b0 - train.movie_id.map(bi).fillna(0)
        bu = r.groupby(train.user_id).mean().to_dict()
        r = train.rating - b0 - train.user_id.map(bu).fillna(0)
        bi = r.groupby(train.movie_id).mean().to_dict()
    pred = b0 + test.user_id.map(bu).fillna(0) + test.movie_id.map(bi).fillna(0)
    if clip:
        pred = pred.clip(1, 5)
    return float(np.sqrt(((pred - test.rating) ** 2).mean()))


def test_fm_quality(spark, medium_tables, out_dir):
    fm_jobs.fm_genre_recommendations(spark, medium_tables, f"{out_dir}/genre")
    test = spark.read.parquet(f"{out_dir}/genre/test_mse").first()
    assert test.test_mse < test.test_variance
    fm_jobs.fm_train(spark, medium_tables, f"{out_dir}/train")
    train = spark.read.parquet(f"{out_dir}/train/training_mse").first()
    assert train.mse < train.label_variance
    encoded = spark.read.parquet(f"{out_dir}/train/one_hot_rows").toPandas()
    one_hot = np.zeros((len(encoded), 1 + max(max(a) for a in encoded.active)))
    for row, active in enumerate(encoded.active):
        one_hot[row, active] = 1.0
    best = np.linalg.lstsq(one_hot, encoded.label, rcond=None)[0]
    assert train.mse < ((one_hot @ best - encoded.label) ** 2).mean() + 0.01

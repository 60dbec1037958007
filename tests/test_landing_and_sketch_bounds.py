"""Landing parsers against a brute-force reader, sketches against exact answers, stream ingest against batch."""

from __future__ import annotations

import csv
import math
import os

import numpy as np
import pandas as pd
import pytest

from ratewise.plans import sketches


def _brute_force_actions(raw: pd.DataFrame) -> dict:
    """Expected accepted lines, parsed with Python's csv module."""
    out = {}
    for r in raw[raw.file_name.str.startswith("user_log_")].itertuples():
        line = r.line[:-1] if r.line.endswith("\r") else r.line
        fields = next(csv.reader([line], delimiter="|", quotechar='"', doublequote=True)) if line else []
        ok = (len(fields) >= 5 and fields[0].isascii() and fields[0].isdigit() and fields[2].isascii()
              and fields[2].isdigit() and int(fields[0]) < 2**63 and int(fields[2]) < 2**63)
        if ok:
            out[(r.file_name, r.line_no)] = (int(fields[0]), int(fields[2]), fields[1], fields[4])
    return out


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_sketches_within_bounds(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    actions = pd.read_parquet(os.path.join(tables_dir, "job_actions.parquet"), columns=["uid", "job_no"])
    actions = actions[actions.job_no.notna()]
    reach = actions.groupby("job_no").uid.nunique()
    rows = actions.groupby("job_no").size()
    got = sketches.approx_job_reach(spark, tables_dir).toPandas().set_index("job_no")
    assert set(got.index) == set(reach.index)
    assert ((got.approx_users - reach[got.index]).abs() <= 0.05 * reach[got.index]).all()
    assert (got.n_rows == rows[got.index]).all()

    n = len(actions)
    top = sketches.approx_top_jobs(spark, tables_dir).toPandas().set_index("job_no")
    assert set(rows[rows >= 0.001 * n].index) <= set(top.index)
    assert (rows[top.index] >= 0.0009 * n).all()
    assert ((top.est_count - rows[top.index]).abs() <= 0.0001 * n).all()

    ratings = pd.read_parquet(os.path.join(tables_dir, "movie_ratings.parquet")).dropna(subset=["rating"])
    quant = sketches.approx_rating_quantiles(spark, tables_dir).toPandas().set_index("movie_id")
    for movie, group in ratings.groupby("movie_id"):
        values = np.sort(group.rating.to_numpy())
        size = len(values)
        assert quant.loc[movie, "n"] == size
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * size)
            positions = np.flatnonzero(values == quant.loc[movie, col]) + 1
            assert len(positions) and positions.min() - (0.01 * size + 1) <= target <= positions.max() + 0.01 * size + 1

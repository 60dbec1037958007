"""SVD jobs against a dense NumPy decomposition of the same matrix."""

from __future__ import annotations

import numpy as np
import pytest

from ratewise.plans import job_site, movies

from .conftest import duck


def _dense(cells, user, item):
    users = np.sort(cells[user].unique())
    items = np.sort(cells[item].unique())
    mat = np.zeros((len(users), len(items)))
    mat[np.searchsorted(users, cells[user]), np.searchsorted(items, cells[item])] = cells["v"]
    return users, items, mat


def _prediction(mat, k=50):
    mean = mat.mean(axis=1, keepdims=True)
    u, s, vt = np.linalg.svd(mat - mean, full_matrices=False)
    kk = min(k, int((s > s[0] * 1e-9).sum()))
    return mean + (u[:, :kk] * s[:kk]) @ vt[:kk], s[:kk]


MOVIE_CELLS_SQL = """
WITH r AS (SELECT * FROM movie_ratings WHERE rating IS NOT NULL),
top AS (SELECT movie_id FROM r GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 600)
SELECT user_id, movie_id, avg(rating) AS v FROM r WHERE movie_id IN (SELECT movie_id FROM top) GROUP BY 1, 2
"""


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_movie_spectrum_and_predictions(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    cells = duck(tables_dir).sql(MOVIE_CELLS_SQL).df()
    users, items, mat = _dense(cells, "user_id", "movie_id")
    pred, sigma = _prediction(mat)
    got = [r.sigma for r in movies.truncated_svd_spectrum(spark, tables_dir).orderBy("component").collect()]
    assert np.allclose(got, sigma, rtol=1e-6)
    table = movies.svd_predict(spark, tables_dir).toPandas()
    assert len(table) == mat.size
    rows = np.searchsorted(users, table.user_id)
    cols = np.searchsorted(items, table.movie_id)
    assert np.allclose(table.pred.to_numpy(), pred[rows, cols], rtol=1e-4, atol=1e-8)


JOB_CELLS_SQL = """
WITH s AS (SELECT uid, job_no, CASE WHEN action = 'applyJob' THEN 5.0 WHEN action = 'saveJob' THEN 3.0
                  WHEN action = 'viewJob' THEN 2.0 WHEN action = 'viewCust' THEN 1.0 END AS score FROM job_actions),
top AS (SELECT job_no FROM s WHERE job_no IS NOT NULL GROUP BY job_no ORDER BY count(*) DESC, job_no LIMIT 600)
SELECT uid, job_no, avg(score) AS v, count(score) AS c FROM s WHERE job_no IN (SELECT job_no FROM top) GROUP BY 1, 2
"""


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_job_recommendations(spark, request, which, out_dir):
    tables_dir = request.getfixturevalue(which)
    pairs = duck(tables_dir).sql(JOB_CELLS_SQL).df()
    cells = pairs[pairs.c > 0]
    users, items, mat = _dense(cells, "uid", "job_no")
    pred, _ = _prediction(mat)
    seen = set(zip(pairs.uid, pairs.job_no))
    recs = job_site.job_svd_recommendations(spark, tables_dir, out_dir).toPandas()
    assert set(recs.uid) <= set(users)
    for uid, group in recs.groupby("uid"):
        a = np.searchsorted(users, uid)
        candidates = sorted(((-pred[a, b], items[b]) for b in range(len(items)) if (uid, items[b]) not in seen))
        expected = [-s for s, _ in candidates[:10]]
        group = group.sort_values("rank")
        assert list(group["rank"]) == list(range(1, len(group) + 1))
        assert len(group) == min(10, len(candidates))
        assert np.allclose(group.score.to_numpy(), expected, rtol=1e-4, atol=1e-8)
        assert not any((uid, j) in seen for j in group.job_no)


def _job_predictions(tables_dir):
    pairs = duck(tables_dir).sql(JOB_CELLS_SQL).df()
    users, items, mat = _dense(pairs[pairs.c > 0], "uid", "job_no")
    return users, items, _prediction(mat)[0], set(zip(pairs.uid, pairs.job_no))


def _check_lists(recs, user, item, users, items, pred, seen):
    """Every list holds the best unseen items by ``pred``, up to swaps of equal scores."""
    for who, group in recs.groupby(user):
        row = pred[np.searchsorted(users, who)]
        expected = sorted((row[b] for b in range(len(items)) if (who, items[b]) not in seen), reverse=True)[:10]
        group = group.sort_values("rank")
        assert list(group["rank"]) == list(range(1, len(expected) + 1))
        assert np.allclose(group.score.to_numpy(), expected, rtol=1e-4, atol=1e-8)
        assert np.allclose(row[np.searchsorted(items, group[item])], expected, rtol=1e-4, atol=1e-8)
        assert not any((who, i) in seen for i in group[item])


def test_submission_pairs_are_scored(spark, small_tables, out_dir):
    users, items, pred, _ = _job_predictions(small_tables)
    place = {u: n for n, u in enumerate(users)}, {i: n for n, i in enumerate(items)}
    expected = sorted(
        (u, j, pred[place[0][u], place[1][j]] if u in place[0] and j in place[1] else None)
        for u, j in duck(small_tables).sql("SELECT uid, job_no FROM apply_pairs").fetchall()
    )
    got = sorted(tuple(r) for r in job_site.svd_apply_pair_scores(spark, small_tables, out_dir).collect())
    assert [r[:2] for r in got] == [r[:2] for r in expected] and any(r[2] is not None for r in got)
    for (_, _, score), (_, _, exact) in zip(got, expected):
        assert (score is None) == (exact is None)
        assert exact is None or score == pytest.approx(exact, rel=1e-4, abs=1e-8)


def test_reasons_are_the_largest_parts_of_the_scores(spark, small_tables, out_dir):
    pairs = duck(small_tables).sql(JOB_CELLS_SQL).df()
    users, items, mat = _dense(pairs[pairs.c > 0], "uid", "job_no")
    _, sigma, vt = np.linalg.svd(mat - mat.mean(axis=1, keepdims=True), full_matrices=False)
    rows = vt[:min(50, int((sigma > sigma[0] * 1e-9).sum()))]
    share = 1 / len(items) + rows.T @ rows
    found = job_site.explain_job_recommendations(spark, small_tables, out_dir).toPandas()
    single = job_site.job_svd_recommendations(spark, small_tables).toPandas()
    assert set(zip(found.uid, found["rank"], found.job_no, found.job)) == set(zip(single.uid, single["rank"], single.job_no, single.job))
    who, what, why = (np.searchsorted(a, b) for a, b in ((users, found.uid), (items, found.job_no), (items, found.reason_job_no)))
    terms = mat[who] * share[what]
    assert np.allclose(terms.sum(axis=1), found.score, rtol=1e-4, atol=1e-8)
    own = np.where(mat[who] > 0, terms, -np.inf)
    assert np.allclose(own.max(axis=1), found.contribution, rtol=1e-4, atol=1e-8)
    assert np.allclose(own[np.arange(len(found)), why], found.contribution, rtol=1e-4, atol=1e-8)
    titles = dict(zip(single.job_no, single.job))
    assert all(titles[job] == title for job, title in zip(found.reason_job_no, found.reason_job) if job in titles)


def test_requested_users_only(spark, small_tables, out_dir):
    users, items, pred, seen = _job_predictions(small_tables)
    asked = {u for u, in duck(small_tables).sql("SELECT DISTINCT uid FROM apply_pairs").fetchall()}
    recs = job_site.job_recs_for_requested_users(spark, small_tables, out_dir).toPandas()
    assert set(recs.uid) == {u for u in asked & set(users) if any((u, i) not in seen for i in items)}
    _check_lists(recs, "uid", "job_no", users, items, pred, seen)


def test_movie_recommendations(spark, small_tables, out_dir):
    cells = duck(small_tables).sql(MOVIE_CELLS_SQL).df()
    users, items, mat = _dense(cells, "user_id", "movie_id")
    recs = movies.movie_svd_recommendations(spark, small_tables, out_dir).toPandas()
    seen = set(zip(cells.user_id, cells.movie_id))
    assert set(recs.user_id) == {u for u in users if any((u, i) not in seen for i in items)}
    _check_lists(recs, "user_id", "movie_id", users, items, _prediction(mat)[0], seen)
    titles = dict(duck(small_tables).sql("SELECT movie_id, title FROM movies").fetchall())
    assert all(titles.get(m) == t for m, t in zip(recs.movie_id, recs.title))


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_spectrum_over_every_movie(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    cells = duck(tables_dir).sql(
        "SELECT user_id, movie_id, avg(rating) AS v FROM movie_ratings WHERE rating IS NOT NULL GROUP BY 1, 2").df()
    _, sigma = _prediction(_dense(cells, "user_id", "movie_id")[2])
    got = [r.sigma for r in movies.large_item_svd(spark, tables_dir).orderBy("component").collect()]
    assert len(got) == len(sigma) and np.allclose(got, sigma, rtol=1e-3)

"""SVD, biased MF and FM on small cases worked by hand and on planted data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.models import mf
from ratewise.models.svd import fit_centered_svd
from ratewise.operators import ratings as R

# Thirteen (user, item, rating) rows; pair (1, 10) is rated twice.
SMALL = [
    (1, 10, 5.0), (1, 10, 3.0), (1, 20, 3.0), (1, 40, 1.0),
    (2, 10, 4.0), (2, 40, 1.0), (2, 50, 2.0),
    (3, 10, 1.0), (3, 20, 1.0), (3, 40, 5.0),
    (7, 20, 1.0), (7, 30, 5.0), (7, 40, 4.0),
]


def _cells(spark):
    rows = spark.createDataFrame(SMALL, "user_id bigint, movie_id bigint, rating double")
    return R.mean_cells(rows)


def test_svd_spectrum_and_predictions(spark):
    model = fit_centered_svd(_cells(spark), k=2, user_col="user_id", item_col="movie_id")
    sigmas = [r.sigma for r in model.spectrum.orderBy("component").collect()]
    assert np.allclose(sigmas, [5.933968, 4.191714], atol=1e-5)
    pred = {(r.user_id, r.movie_id): r.score for r in model.predict().collect()}
    expected_user1 = {10: 3.643706, 20: 1.900527, 30: -0.585779, 40: 1.590570, 50: 1.450975}
    for item, value in expected_user1.items():
        assert pred[(1, item)] == pytest.approx(value, abs=1e-5)
    assert pred[(7, 10)] == pytest.approx(-0.761624, abs=1e-5)


def test_svd_full_rank_reproduces_cells_and_caps_k(spark):
    cells = _cells(spark)
    model = fit_centered_svd(cells, k=50, user_col="user_id", item_col="movie_id")
    assert model.k == 4
    pred = {(r.user_id, r.movie_id): r.score for r in model.predict().collect()}
    for r in cells.collect():
        assert pred[(r.user_id, r.movie_id)] == pytest.approx(r.value, abs=1e-8)
    assert pred[(7, 10)] == pytest.approx(0.0, abs=1e-8)


def test_svd_recommendations_exclude_history(spark):
    cells = _cells(spark)
    model = fit_centered_svd(cells, k=2, user_col="user_id", item_col="movie_id")
    recs = model.recommend(cells.select("user_id", "movie_id"), k=2).collect()
    got = {}
    for r in recs:
        got.setdefault(r.user_id, []).append((r.rank, r.movie_id))
    assert [m for _, m in sorted(got[1])] == [50, 30]
    assert [m for _, m in sorted(got[2])] == [20, 30]
    assert [m for _, m in sorted(got[3])] == [30, 50]
    assert [m for _, m in sorted(got[7])] == [50, 10]


def _fixed_mf(spark):
    users = spark.createDataFrame([(1, 0.5, [1.0, 0.5]), (2, -0.5, [-1.0, 2.0])], mf.FACTOR_SCHEMA)
    items = spark.createDataFrame([(10, 0.25, [2.0, 1.0]), (20, -0.25, [0.5, -1.0])], mf.FACTOR_SCHEMA)
    return mf.MfModel(3.0, users, items, 2)


def _many_ratings(spark):
    """400 ratings with repeated rows, ids that are null or not in the model, and null ratings; and the model."""
    rng = np.random.default_rng(5)
    rows = [(int(u) if u else None, int(i) if i else None, float(r) if r else None)
            for u, i, r in zip(rng.integers(0, 12, 200), rng.integers(0, 9, 200), rng.integers(0, 6, 200))] * 2
    users, items = ([(n, float(rng.normal()), rng.normal(size=2).tolist()) for n in range(1, last)] for last in (10, 8))
    model = mf.MfModel(3.0, *(spark.createDataFrame(side, mf.FACTOR_SCHEMA) for side in (users, items)), 2)
    return rows, spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double"), users, items, model


@pytest.fixture()
def no_broadcast(spark):
    """Has small tables joined like large ones."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_mf_loss_counts_repeats_and_takes_unknown_ids_as_zeros(spark, no_broadcast):
    rows, table, users, items, model = _many_ratings(spark)
    (p, q), none = ({n: (b, np.array(f)) for n, b, f in side} for side in (users, items)), (0.0, np.zeros(2))
    error = penalty = 0.0
    for user, item, rating in rows:
        if rating is not None:
            (b_u, f_u), (b_i, f_i) = p.get(user, none), q.get(item, none)
            error += (3 + b_u + b_i + f_u @ f_i - rating) ** 2 / 2
            penalty += (f_u @ f_u + f_i @ f_i) / 2
    assert tuple(mf.loss(table, model, 0.1, "user_id", "movie_id").first()) == pytest.approx((error, penalty, error + 0.1 * penalty))


def test_mf_loss_shuffles_ratings_once(spark, no_broadcast):
    _, table, _, _, model = _many_ratings(spark)
    plan = mf.loss(table, model, 0.1, "user_id", "movie_id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 4  # ratings, users, items, sums


@pytest.mark.parametrize("blocks", [(1, 1), (1, 3), (3, 1), (2, 3)])
def test_mf_predictions_are_the_same_in_blocks(spark, blocks):
    _, table, _, _, model = _many_ratings(spark)
    whole, dealt = (mf.predict(table, model, "user_id", "movie_id", blocks=b) for b in (None, blocks))
    assert dealt.columns == whole.columns
    assert sorted(map(repr, dealt.collect())) == sorted(map(repr, whole.collect()))


def test_mf_blocks_copy_fewer_rows_than_there_are_ratings():
    assert mf._fewest_copies(1000, 90, 10, 4) == (4, 1)
    assert mf._fewest_copies(40 * mf.CELL_ROWS, 1000, 1000, 4) in ((8, 5), (5, 8))
    assert mf._fewest_copies(1000, 900, 800, 4) is None
    assert mf._fewest_copies(0, 0, 0, 4) is None


def _planted(spark, seed=7):
    """200 users x 100 items, 30% observed, biases plus a rank-3 product plus noise."""
    rng = np.random.default_rng(seed)
    u_b, i_b = rng.normal(0, 0.5, 200), rng.normal(0, 0.5, 100)
    p, q = rng.normal(0, 0.6, (200, 3)), rng.normal(0, 0.6, (100, 3))
    mask = rng.random((200, 100)) < 0.3
    users, items = np.nonzero(mask)
    rating = 3 + u_b[users] + i_b[items] + (p[users] * q[items]).sum(1) + rng.normal(0, 0.1, len(users))
    held = rng.random(len(users)) < 0.1
    rows = [(int(a), int(b), float(c), "test" if h else "train") for a, b, c, h in zip(users, items, rating, held)]
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, split string")


def test_mf_learns_planted_model_and_never_raises_loss(spark, out_dir):
    data = _planted(spark).persist()
    train = data.where("split = 'train'")
    model = mf.train(train, f"{out_dir}/ck", dim=5, reg=0.05, sweeps=6)
    saved = [mf.load_sweep(spark, model.folder, sweep, 5) for sweep in range(1, 7)]
    losses = [mf.loss(train, m, 0.05, "user_id", "movie_id").first().loss for m in saved]
    assert all(b <= a + 1e-6 * abs(a) for a, b in zip(losses, losses[1:]))
    test = mf.predict(data.where("split = 'test'"), model, "user_id", "movie_id")
    rmse = test.agg(F.sqrt(F.avg(F.pow(F.col("pred") - F.col("rating"), 2)))).first()[0]
    mean = train.agg(F.avg("rating")).first()[0]
    base = data.where("split = 'test'").agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mean), 2)))).first()[0]
    assert rmse < 0.5 * base


def test_mf_resumes_from_checkpoint(spark, out_dir):
    train = _planted(spark, seed=3).where("split = 'train'")
    first = mf.train(train, f"{out_dir}/ck", dim=3, reg=0.05, sweeps=2)
    resumed = mf.train(train, f"{out_dir}/ck", dim=3, reg=0.05, sweeps=3)
    straight = mf.train(train, f"{out_dir}/ck2", dim=3, reg=0.05, sweeps=3)
    a = {r.id: r.bias for r in resumed.users.collect()}
    b = {r.id: r.bias for r in straight.users.collect()}
    assert first is not None and a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k], abs=1e-9) for k in a)
    assert first.folder == resumed.folder
    assert spark.read.parquet(f"{resumed.folder}/sweep=00003/users").count() == len(a)


def test_mf_trains_afresh_on_other_ratings(spark, out_dir):
    old = spark.createDataFrame([(1, 1, 4.0), (2, 2, 4.0)], "user_id bigint, movie_id bigint, rating double")
    new = spark.createDataFrame([(1, 1, 1.0), (2, 2, 2.0)], "user_id bigint, movie_id bigint, rating double")
    assert mf.train(old, out_dir, dim=2, sweeps=1).global_bias == 4.0
    assert mf.train(new, out_dir, dim=2, sweeps=1).global_bias == 1.5


def test_mf_init_is_seeded_and_truncated(spark):
    ids = spark.range(2000).select(F.lit("user").alias("axis"), F.col("id"))
    a = mf.init_factors(ids, 5, 0.02, 11).orderBy("id").collect()
    b = mf.init_factors(ids.repartition(7), 5, 0.02, 11).orderBy("id").collect()
    assert [r.factors for r in a] == [r.factors for r in b]
    values = np.concatenate([r.factors for r in a])
    assert np.abs(values).max() <= 0.04 and abs(values.mean()) < 0.07 / np.sqrt(len(values))
    assert abs(values.std() / 0.0176 - 1) < 3 / np.sqrt(len(values))


def _fm_rows(spark):
    r = np.random.default_rng(4)
    rows = [(u, m, g, float(r.integers(1, 6))) for u in range(1, 6) for m in range(1, 9) for g in ("A", "B") if (u + m) % 3]
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, genre string, rating double")


def _fm_score(weights, intercept, active):
    w, v = ([np.array(weights[i][k]) for i in active] for k in (0, 1))
    return intercept + sum(w) + v[0] @ v[1] + v[0] @ v[2] + v[1] @ v[2]


def test_fm_jobs_rank_by_the_saved_weights(spark, small_tables, out_dir):
    from ratewise.plans import fm_jobs

    recs = fm_jobs.fm_genre_recommendations(spark, small_tables, f"{out_dir}/genre").toPandas()
    donor = fm_jobs.fm_donor_recommendations(spark, small_tables, f"{out_dir}/donor").toPandas()
    table = {r.name: (r.w, r.v) for r in spark.read.parquet(f"{out_dir}/genre/weights").collect()}
    assert table == {r.name: (r.w, r.v) for r in spark.read.parquet(f"{out_dir}/donor/weights").collect()}
    intercept = table.pop("_intercept")[0]
    unknown = (0.0, [0.0] * 7)
    rows = spark.read.parquet(f"{out_dir}/genre/cohort_rows").toPandas()
    movies = spark.read.parquet(f"{small_tables}/movies.parquet").toPandas().set_index("movie_id")
    seen = {u: set(g.movie_id) for u, g in rows.groupby("user_id")}

    def score(user, movie, genres):
        names = [(f"movieid_{movie}", f"genres_{g}", f"_userid_{user}") for g in genres]
        return np.mean([_fm_score([table.get(n, unknown) for n in three], intercept, (0, 1, 2)) for three in names])

    def same_list(got, scores):
        want = sorted(((s, m) for m, s in scores.items()), reverse=True)[:50]
        got = got.sort_values("rank")
        assert list(got["rank"]) == list(range(1, len(want) + 1))
        assert np.allclose(got.score, [s for s, _ in want], atol=1e-9)
        assert all(scores[m] == pytest.approx(s, abs=1e-9) for m, s in zip(got.movie_id, got.score))
        assert list(got.title) == list(movies.title[got.movie_id])

    for user in seen:
        others = set().union(*(s for u, s in seen.items() if u != user)) - seen[user]
        same_list(recs[recs.user_id == user], {m: score(user, m, movies.genres[m].split("|")) for m in others})
    target, source = rows.groupby("user_id").size().reset_index(name="n").sort_values(["n", "user_id"], ascending=[False, True]).user_id[:2]
    unseen = sorted(set().union(*seen.values()) - seen[target])[1:1000]
    genres = rows[(rows.user_id == source) & rows.movie_id.isin(unseen)].groupby("movie_id").genre.unique()
    assert set(donor.user_id) == {target}
    same_list(donor, {m: score(target, m, g) for m, g in genres.items()})


def test_list_comparison(spark):
    from ratewise.plans.fm_jobs import compare_lists

    one = spark.createDataFrame([(1, 10), (1, 11), (1, 11), (2, 10), (3, 5)], "user_id bigint, movie_id bigint")
    two = spark.createDataFrame([(1, 11), (1, 12), (1, 13), (2, 9)], "user_id bigint, movie_id bigint")
    assert sorted(map(tuple, compare_lists(one, two).collect())) == [(1, 2, 3, 1, 0.25), (2, 1, 1, 0, 0.0)]


def test_several_checkpoints_are_read_at_once(spark, out_dir):
    rows = spark.range(60).selectExpr("id % 7 as user_id", "id % 11 as movie_id", "1D + id % 5 as rating")
    model = mf.train(rows, out_dir, dim=2, sweeps=3)
    for side, table in zip(("users", "items"), mf.load_sweeps(spark, model.folder, range(2, 4)), strict=True):
        want = {(n, *row[:2], *row[2]) for n in range(2) for row in getattr(mf.load_sweep(spark, model.folder, n + 2, 2), side).collect()}
        assert {(row.model, row.id, row.bias, *row.factors) for row in table.collect()} == want

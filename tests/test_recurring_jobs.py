"""Backtest, weekly changes, monthly retraining and file profile against independent calculations."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from ratewise.operators.profile import profile_columns
from ratewise.plans import job_site, movies, sketches

from .conftest import duck

CUTOFF = "2026-06-01 00:00:00"


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_backtest_of_popular_jobs(spark, request, which, out_dir):
    tables_dir = request.getfixturevalue(which)
    rows = duck(tables_dir).sql(
        f"SELECT uid, job_no, action, logged_at < '{CUTOFF}' AS known FROM job_actions WHERE job_no IS NOT NULL"
    ).fetchall()
    seen, counts = {}, Counter()
    for uid, job, _, known in rows:
        if known:
            seen.setdefault(uid, set()).add(job)
            counts[job] += 1
    targets = {(u, j) for u, j, action, known in rows if not known and action == "applyJob" and u in seen and j not in seen[u]}
    ranked = sorted(counts, key=lambda job: (-counts[job], job))
    lists = {u: [j for j in ranked if j not in seen[u]][:10] for u in seen}
    hits = {(u, j) for u, j in targets if j in lists[u]}
    got = {r.model: r for r in job_site.job_recommendation_backtest(spark, tables_dir, out_dir, CUTOFF).collect()}
    assert set(got) == ({"svd", "popular"} if targets else set())
    if targets:
        users = len({u for u, _ in targets})
        popular = got["popular"]
        assert (popular.users, popular.targets, popular.hits) == (users, len(targets), len(hits))
        assert popular.recall == pytest.approx(len(hits) / len(targets))
        assert popular.hit_rate == pytest.approx(len({u for u, _ in hits}) / users)
        assert (got["svd"].users, got["svd"].targets) == (users, len(targets))
        written = spark.read.parquet(f"{out_dir}/lists").where("model = 'popular'").collect()
        assert {(r.uid, r.rank, r.job_no) for r in written} == {
            (u, n, j) for u, jobs in lists.items() for n, j in enumerate(jobs, 1)
        }


def test_weekly_changes_agree_with_single_runs(spark, small_tables, out_dir):
    changes = job_site.weekly_job_recommendation_changes(spark, small_tables, out_dir).toPandas()
    single = job_site.job_svd_recommendations(spark, small_tables).toPandas()
    now = changes[changes.new_rank.notna()]
    assert set(zip(now.uid, now.job_no, now.new_rank)) == set(zip(single.uid, single.job_no, single["rank"]))
    expected = np.where(changes.old_rank.isna(), "new", np.where(changes.new_rank.isna(), "dropped", "kept"))
    assert (changes.status == expected).all() and not changes.duplicated(["uid", "job_no"]).any()
    again = job_site.weekly_job_recommendation_changes(spark, small_tables, out_dir).toPandas()
    order = ["uid", "job_no"]
    assert again.sort_values(order).reset_index(drop=True).equals(changes.sort_values(order).reset_index(drop=True))


def test_job_spectrum_over_every_job(spark, small_tables):
    cells = duck(small_tables).sql("""
        WITH s AS (SELECT uid, job_no, CASE action WHEN 'applyJob' THEN 5 WHEN 'saveJob' THEN 3 WHEN 'viewJob' THEN 2
                          WHEN 'viewCust' THEN 1 END AS score FROM job_actions WHERE job_no IS NOT NULL)
        SELECT uid, job_no, avg(score) AS v FROM s WHERE score IS NOT NULL GROUP BY 1, 2""").df()
    matrix = cells.pivot(index="uid", columns="job_no", values="v").fillna(0).to_numpy()
    exact = np.linalg.svd(matrix - matrix.mean(axis=1, keepdims=True), compute_uv=False)
    exact = exact[exact > exact[0] * 1e-10][:50]
    got = [r.sigma for r in job_site.job_score_spectrum(spark, small_tables).orderBy("component").collect()]
    assert len(got) == len(exact) and np.allclose(got, exact, rtol=1e-3)


def test_profile_types_follow_from_all_values(spark):
    rows = [("0042", "1.50", "a", None, "9223372036854775808", "-0"), ("42", "15e-1", "A", "", "1", "0"),
            (None, "NaN", "a ", None, "1.0", "7"), ("-1", ".5", "1", None, None, "7")]
    got = {r.column_name: tuple(r)[1:] for r in profile_columns(
        spark.createDataFrame(rows, "i string, n string, t string, e string, big string, zero string")).collect()}
    assert got == {
        "i": ("integer", 4, 1, 2), "n": ("number", 4, 0, 3), "t": ("text", 4, 0, 4), "e": ("text", 4, 4, 0),
        "big": ("number", 4, 1, 2), "zero": ("integer", 4, 0, 2),
    }
    assert [tuple(r) for r in profile_columns(spark.createDataFrame([], "a string")).collect()] == [("a", "text", 0, 0, 0)]


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_movie_file_profile(spark, request, which, out_dir):
    tables_dir = request.getfixturevalue(which)
    got = {(r.file, r.column_name): (r.type, r.n_rows, r.n_empty, r.n_distinct)
           for r in movies.profile_movie_files(spark, tables_dir, out_dir).collect()}
    assert len(got) == 10
    for name, (table, header) in movies.MOVIE_FILES.items():
        columns = duck(tables_dir).sql(f"SELECT * FROM {table}").columns
        for column, title in zip(columns, header, strict=True):
            expected = duck(tables_dir).sql(f"""
                SELECT count(*), count(*) - count(nullif(CAST({column} AS VARCHAR), '')),
                       count(DISTINCT nullif(CAST({column} AS VARCHAR), '')) FROM {table}""").fetchall()[0]
            if got[name, title][0] != "text":
                expected = expected[:2] + duck(tables_dir).sql(
                    f"SELECT count(DISTINCT CAST({column} AS DOUBLE)) FROM {table}").fetchall()[0]
            assert got[name, title][1:] == expected, (name, title)


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_heavily_used_jobs(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    counts = dict(duck(tables_dir).sql("SELECT job_no, count(*) FROM job_actions WHERE job_no IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.job_no: r.est_count for r in sketches.approx_top_jobs(spark, tables_dir).collect()}
    assert {j for j, c in counts.items() if c >= 0.001 * n} <= set(got)
    assert all(counts[j] >= 0.0009 * n and abs(counts[j] - c) <= 0.0001 * n for j, c in got.items())

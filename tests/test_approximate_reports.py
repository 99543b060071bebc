"""Approximate reports stay within their stated error of exact answers."""

from __future__ import annotations

import math

from reelhouse.plans import reports as R
from reelhouse.plans.warehouse import over_warehouse_sql

from .sql_compare import duckdb_rows


def _exact(tables_dir, body):
    return duckdb_rows(tables_dir, over_warehouse_sql(body))


def test_distinct_stars_per_genre_within_five_percent(spark, small_dir):
    got = {r.genre: r.stars for r in R.run_approx_distinct_stars_per_genre(spark, small_dir).collect()}
    exact = _exact(small_dir, """
SELECT d.name, count(DISTINCT s.star_id) FROM dims d LEFT JOIN m2g g ON g.genre_id = d.id
LEFT JOIN m2s s ON s.movie_id = g.movie_id WHERE d.dimension = 'genre' GROUP BY d.name""")
    assert set(got) == {k[0] for k in exact}
    for genre, n in exact:
        assert abs(got[genre] - n) <= 0.05 * n, genre


def test_rating_quantiles_within_rank_error(spark, small_dir):
    got = {r.genre: r for r in R.run_approx_rating_quantiles(spark, small_dir).collect()}
    ratings = _exact(small_dir, """
SELECT g.genre, list(m.rating::DOUBLE ORDER BY m.rating) FROM m2g g JOIN movie m
ON m.id = g.movie_id WHERE m.rating IS NOT NULL GROUP BY g.genre""")
    assert set(got) == {k[0] for k in ratings}
    for genre, values in ratings:
        n = len(values)
        row = got[genre]
        assert row.rated == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            ok = [values[i - 1] for i in range(1, n + 1) if abs(i - q * n) <= 0.01 * n + 1]
            assert any(math.isclose(v, x, rel_tol=1e-6) for x in ok), (genre, q, v)


def test_heavy_hitters_match_exact_counts(spark, small_dir):
    got = {r.star: r.movies for r in R.run_heavy_hitter_stars(spark, small_dir).collect()}
    counts = {k[0]: k[1] for k in _exact(small_dir, "SELECT star, count(*) FROM m2s GROUP BY star")}
    total = sum(counts.values())
    top = sorted(counts.values(), reverse=True)
    twentieth = top[min(19, len(top) - 1)]
    assert len(got) == min(20, len(counts))
    for star, est in got.items():
        assert abs(est - counts[star]) <= 0.001 * total
    for star, n in counts.items():
        if n > twentieth + 0.002 * total:
            assert star in got

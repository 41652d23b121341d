"""Order statistics and running sums that are dealt out over ranges of values (values made up for the tests)."""

import numpy as np
import pytest

from dailycast.operators.ordered import exact_median, range_sql, running_sums, value_cuts


@pytest.mark.parametrize("values", [[3.0], [1.0, 2.0], [5.0, None, 5.0, 1.0, 9.0], [-2.5, 1e-7, 0.0, 7.0], "many", "ties"])
def test_median_equals_numpy(spark, values):
    rng = np.random.default_rng(5)
    if values == "many":
        values = np.round(rng.normal(0, 100, 3000), 2).tolist()
    elif values == "ties":
        values = rng.integers(0, 4, 1000).astype(float).tolist()
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    assert exact_median(rows, "v") == np.median([v for v in values if v is not None])


def test_median_of_nothing_is_none(spark):
    assert exact_median(spark.createDataFrame([(None,)], "v double"), "v") is None


def test_running_sums_cross_ranges(spark):
    rng = np.random.default_rng(6)
    rows = [(k, float(v), int(rng.integers(1, 9))) for k in ("a", "b") for v in np.unique(rng.integers(-50, 50, 60))]
    table = spark.createDataFrame(rows, "k string, v double, n long")
    table = table.selectExpr("*", f"{range_sql('v', value_cuts(table, ['v'], 7)['v'])} AS range")
    assert table.select("range").distinct().count() == 7
    for r in running_sums(table, ["k"], "v", ["n"]).collect():
        own = sorted((v, n) for k, v, n in rows if k == r.k)
        assert r.n_upto == sum(n for v, n in own if v <= r.v) and r.n_all == sum(n for _, n in own)
        assert r.next_value == min((v for v, _ in own if v > r.v), default=None)

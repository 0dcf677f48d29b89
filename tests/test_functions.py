"""Column helpers and distributed operators on hand-made rows, including edge cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.functions.calendar import months_between_boundaries, week_of_year_sunday, whole_years
from tallyspark.functions.numeric import bin_by_edges, edge_label, equal_width_bin, exact_ratio_rounded, ratio
from tallyspark.functions.text import strict_bigint, trim_space
from tallyspark.operators.pick import first_per_key
from tallyspark.operators.quantiles import exact_quantiles
from tallyspark.operators.rank import ntile, ordered_index, row_number


def test_week_of_year_sunday(spark):
    days = [dt.date(2023, 1, 1), dt.date(2023, 1, 7), dt.date(2023, 1, 8), dt.date(2022, 1, 1), dt.date(2022, 1, 2),
            dt.date(2024, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(week_of_year_sunday(F.col("d"))).collect()]
    expect = []
    for d in days:
        jan1 = dt.date(d.year, 1, 1)
        sunday_first = (jan1.isoweekday() % 7) + 1
        expect.append((d.timetuple().tm_yday + sunday_first - 2) // 7 + 1)
    assert got == expect == [1, 1, 2, 1, 2, 53]


def test_month_boundaries_and_whole_years(spark):
    pairs = [(dt.date(2023, 1, 31), dt.date(2023, 2, 1)), (dt.date(2023, 1, 1), dt.date(2023, 1, 31)),
             (dt.date(2022, 12, 31), dt.date(2023, 1, 1))]
    df = spark.createDataFrame(pairs, "a date, b date")
    assert [r[0] for r in df.select(months_between_boundaries(F.col("a"), F.col("b"))).collect()] == [1, 0, 1]
    start = dt.date(2000, 1, 1)
    offsets = [364, 365, 366, 1461, -1, -365, -366]
    df = spark.createDataFrame([(start, start + dt.timedelta(days=o)) for o in offsets], "a date, b date")
    got = [r[0] for r in df.select(whole_years(F.col("a"), F.col("b"))).collect()]
    assert got == [o // 365 for o in offsets]


def test_ratios_and_rounding(spark):
    df = spark.createDataFrame([(201, 200), (1, 0), (0, 3), (2, 3)], "m long, f long")
    got = df.select(ratio(F.col("m"), F.col("f")).alias("r"), exact_ratio_rounded(F.col("m"), F.col("f"), 2).alias("q")).collect()
    assert got[1]["r"] is None and got[1]["q"] is None
    assert float(got[0]["q"]) == 1.01 and float(got[3]["q"]) == 0.67


def test_bins_by_edges(spark):
    edges = [20.0, 30.0, 40.0, 50.00001]
    labels = ["a", "b", "c"]
    vals = [19.0, 20.0, 25.0, 30.0, 30.5, 50.0, 50.00001, 60.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(bin_by_edges(F.col("v"), edges, labels)).collect()]
    assert got == [None, "a", "a", "a", "b", "c", "c", None, None]
    left = [r[0] for r in df.select(bin_by_edges(F.col("v"), edges, labels, closed="left")).collect()]
    assert left == [None, "a", "a", "b", "b", "c", None, None, None]
    assert edge_label(4.0) == "4" and edge_label(51.00001) == "51.00" and edge_label(-1.0) == "-1"


def test_equal_width_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 9.99, 10, 55, 100]], "v double")
    got = [r[0] for r in df.select(equal_width_bin(F.col("v"), F.lit(0.0), F.lit(100.0), 10)).collect()]
    assert got == [1, 1, 1, 2, 6, 10]
    same = [r[0] for r in df.select(equal_width_bin(F.col("v"), F.lit(5.0), F.lit(5.0), 10)).collect()]
    assert set(same) == {1}


@pytest.mark.parametrize("n", [0, 1, 3, 4, 10, 37])
def test_ntile_sizes_match_definition(spark, n):
    df = spark.range(n).select((F.col("id") % 3).alias("v"), F.col("id").alias("k"))
    got = {r["k"]: r["tile"] for r in ntile(df, [F.col("v").desc(), F.col("k")], 4).collect()}
    order = sorted(range(n), key=lambda k: (-(k % 3), k))
    q, r = divmod(n, 4)
    sizes = [q + 1] * r + [q] * (4 - r)
    expect, pos = {}, 0
    for tile, size in enumerate(sizes, start=1):
        for k in order[pos:pos + size]:
            expect[k] = tile
        pos += size
    assert got == expect


def test_grouped_positions_with_null_groups(spark):
    rows = [(g, v) for g in ("a", "b", None) for v in range(7)] + [("a", 100)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = ordered_index(df, [F.col("v").desc()], ["g"], num_partitions=5).collect()
    for g in ("a", "b", None):
        mine = sorted((r["_pos"], r["v"], r["_n"]) for r in got if r["g"] == g)
        values = sorted((v for gg, v in rows if gg == g), reverse=True)
        assert [p for p, _, _ in mine] == list(range(len(values)))
        assert [v for _, v, _ in mine] == values
        assert {n for _, _, n in mine} == {len(values)}
    ranks = row_number(df.where("g = 'a'"), [F.col("v")], "rank").orderBy("rank").collect()
    assert [r["rank"] for r in ranks] == list(range(1, 9))


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    values = {"x": rng.integers(0, 50, 101).tolist(), "y": [5], "z": rng.normal(size=40).tolist()}
    rows = [(k, float(v)) for k, vs in values.items() for v in vs] + [("x", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["k"]).collect()}
    for k, vs in values.items():
        assert got[k]["n"] == len(vs)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert got[k][name] == pytest.approx(float(np.quantile(vs, p)))


def test_first_per_key_picks_deterministically(spark):
    rows = [("o1", 3, "x"), ("o1", None, "y"), ("o1", 1, "z"), ("o2", None, "w")]
    df = spark.createDataFrame(rows, "k string, s int, t string")
    got = {r["k"]: r["t"] for r in first_per_key(df, ["k"], [F.col("s").isNull(), F.col("s")], ["t"]).collect()}
    assert got == {"o1": "z", "o2": "w"}


def test_text_helpers(spark):
    df = spark.createDataFrame([(" 12 ",), ("+7",), ("1.0",), ("x1",), (None,), ("\n a \t",)], "t string")
    got = df.select(strict_bigint(F.col("t")).alias("n"), trim_space(F.col("t")).alias("s")).collect()
    assert [r["n"] for r in got] == [12, 7, None, None, None, None]
    assert got[5]["s"] == "a"


def test_quantiles_spread_a_value_that_most_rows_share(spark):
    """Equal values are one row of the sort, and the result is that of all rows."""
    import numpy as np
    from pyspark.sql import functions as F

    from tallyspark.operators.quantiles import exact_quantiles, value_positions

    rows = spark.range(20_000).select((F.col("id") % 3).alias("g"), F.when(F.col("id") % 10 < 9, 5).otherwise(F.col("id") % 97).alias("v"))
    assert value_positions(rows, "v", ["g"]).count() <= 3 * 97
    for r in exact_quantiles(rows, "v", [0.05, 0.5, 0.99], ["g"]).collect():
        values = [x.v for x in rows.where(F.col("g") == r.g).collect()]
        assert np.allclose(r[2:], np.quantile(values, [0.05, 0.5, 0.99])) and r.n == len(values)


@pytest.mark.parametrize(("rows", "k"), [(1, 4), (3, 4), (50, 4), (50, 7), (0, 4)])
@pytest.mark.parametrize("descending", [False, True])
def test_tiles_from_counts_equal_sorted_tiles(spark, rows, k, descending):
    from tallyspark.operators.rank import ntile_counted

    values = [(n * 7 % 53, min(n * n % 11, 4)) for n in range(rows)]
    got = ntile_counted(spark.createDataFrame(values, "id long, value long").repartition(3), "value", "id", k, descending=descending).collect()
    place = {one: n for n, one in enumerate(sorted(values, key=lambda v: (-v[1] if descending else v[1], v[0])))}
    small, extra = divmod(rows, k)
    sizes = [small + (t < extra) for t in range(k)]
    tiles = [t + 1 for t, size in enumerate(sizes) for _ in range(size)]
    assert {(r.id, r.value): r.tile for r in got} == {one: tiles[n] for one, n in place.items()}

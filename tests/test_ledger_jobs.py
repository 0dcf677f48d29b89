"""Settlements, unusual spends, double loads and headcounts against reference SQL, and on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from tallyspark.plans import card_watch, cards_sql, publish, retail_sql, unit_loads, workforce, workforce_sql
from tallyspark.sources.published import published
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (publish.card_settlements, cards_sql.SETTLEMENTS_SQL),
    (card_watch.unusual_spends, cards_sql.UNUSUAL_SPENDS_SQL),
    (publish.unique_units, retail_sql.UNIQUE_UNITS_SQL),
    (workforce.headcount_history, workforce_sql.HEADCOUNT_HISTORY_SQL),
]


@pytest.mark.parametrize(("job", "sql"), CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(base, sql))


def _portfolio(spark, folder, ledger, holders):
    spark.createDataFrame([(k, n, c, m, None, Decimal(a)) for k, n, c, m, a in ledger],
                          "kind string, sl_no long, customer string, month string, spend_type string, amount decimal(14,2)").write.parquet(f"{folder}/card_ledger.parquet")
    spark.createDataFrame(holders, "customer_no long, customer string, credit_limit decimal(14,2)").write.parquet(f"{folder}/card_holders.parquet")


def test_settlement_of_each_spend(spark, scratch):
    # Made-up ledger: paid ahead, ties on one day, a part left open, an amount of 0, a limit of 0, and a busy holder.
    ledger = [("repayment", 1, "A", "01-Jan-20", 50), ("spend", 2, "A", "03-Jan-20", 40), ("spend", 1, "A", "03-Jan-20", 30), ("repayment", 2, "A", "09-Jan-20", 20),
              ("spend", 3, "A", "04-Jan-20", 60), ("spend", 4, "A", "04-Jan-20", 0), ("spend", 5, "A", "05-Jan-20", 7), ("repayment", 3, "B", "05-Jan-20", 7),
              ("spend", 6, "B", "05-Jan-20", 7), ("spend", 7, None, "05-Jan-20", 7)]
    draw = random.Random(3)
    busy = [(("spend", "repayment")[draw.random() < 0.4], 100 + k, f"{draw.randint(1, 9):02d}-Mar-20", draw.randint(1, 9)) for k in range(3000)]
    _portfolio(spark, scratch, ledger + [(k, n, "C", m, a) for k, n, m, a in busy], [(1, "A", Decimal(1000)), (2, "B", Decimal(0)), (3, "C", Decimal(1000))])
    rows = {(r.customer_no, r.sl_no): r for r in publish.card_settlements(spark, scratch, f"{scratch}/out").collect()}
    day = lambda d: dt.date(2020, 1, d)
    assert {n: (float(r.unpaid), r.settled_on) for (c, n), r in rows.items() if c == 1} == {1: (0, day(3)), 2: (0, day(9)), 3: (60, None), 5: (7, None)}
    assert {(r.sl_no, r.kind, r.reason) for r in published(spark, f"{scratch}/out", "left_out").collect()} == {
        (4, "spend", "nothing to book"), (3, "repayment", "nothing to book"), (6, "spend", "nothing to book"), (7, "spend", "no customer")}

    # The busy holder again, one payment at a time.
    spends = sorted((m, n, a) for k, n, m, a in busy if k == "spend")
    want, open_amounts = {}, [a for _, _, a in spends]
    at = 0
    for paid_on, _, amount in sorted((m, n, a) for k, n, m, a in busy if k == "repayment"):
        while amount and at < len(spends):
            part = min(amount, open_amounts[at])
            open_amounts[at] -= part
            amount -= part
            if not open_amounts[at]:
                want[spends[at][1]] = max(paid_on, spends[at][0])
                at += 1
    got = {n: r for (c, n), r in rows.items() if c == 3}
    assert len(got) == len(spends)
    assert {n: r.settled_on.strftime("%d-%b-%y") for n, r in got.items() if r.settled_on} == want
    assert [float(got[n].unpaid) for _, n, _ in spends] == open_amounts


def test_exactly_the_limit_is_not_unusual(spark, scratch):
    # Made-up ledger: five spends of 10 within a year, one of them a leap year before, then 50 and 50.01 on the same day.
    days = ["01-Mar-19", "02-Mar-19", "05-May-19", "06-May-19", "07-May-19"]
    _portfolio(spark, scratch, [("spend", n, "A", d, "10") for n, d in enumerate(days)] + [("spend", 10, "A", "29-Feb-20", "50"), ("spend", 11, "A", "29-Feb-20", "50.01"),
                                                                                        ("spend", 12, "A", "01-Mar-20", "999")], [(1, "A", Decimal(5)), (2, "A", Decimal(5))])
    assert {(r.customer_no, r.sl_no, r.earlier_spends, r.usual_amount) for r in card_watch.unusual_spends(spark, scratch).collect()} == {
        (1, 11, 5, 10.0), (2, 11, 5, 10.0), (1, 12, 6, 140.01 / 6), (2, 12, 6, 140.01 / 6)}
    assert not card_watch.unusual_spends(spark, scratch, least_spends=7).count()


def test_chains_of_double_loads(spark):
    at = lambda *seconds: [("o1", None, dt.datetime(2024, 1, 1, 23, 59) + dt.timedelta(seconds=s)) for s in seconds]
    rows = spark.createDataFrame(at(0, 0, 50, 110, 171, 231) + [("o1", "web", at(10)[0][2])], "order_id string, channel string, loaded_at timestamp")
    kept = unit_loads.unique_units(rows)
    assert sorted(kept.collect(), key=str) == sorted((r for r in rows.distinct().collect() if r.channel or r.loaded_at in (at(0)[0][2], at(171)[0][2])), key=str)
    assert unit_loads.unique_units(kept).count() == kept.count() == 3
    assert {(r.landed_on.day, r.landed, r.removed) for r in unit_loads.removed_per_day(rows, kept).collect()} == {(1, 4, 2), (2, 3, 2)}
    assert not unit_loads.unique_units(rows.limit(0)).count()

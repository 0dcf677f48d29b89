"""Cross-selling offers, customer table and card accounts against reference SQL, and on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tallyspark.plans import card_accounts, cards_sql, cross_sell, publish, retail_sql
from tallyspark.sources.published import published
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (publish.cross_sell_offers, retail_sql.CROSS_SELL_OFFERS_SQL),
    (publish.customer_profile, retail_sql.CUSTOMER_PROFILE_SQL),
    (publish.account_months, cards_sql.ACCOUNT_MONTHS_SQL),
]


@pytest.mark.parametrize(("job", "sql"), CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(base, sql))


def test_offers_to_customers_who_own_almost_all(spark):
    """Short partner lists are made longer until they hold enough that the customer lacks."""
    draw = random.Random(5)
    orders = {o: {f"p{min(int(draw.expovariate(0.2)), 29):02d}" for _ in range(4)} for o in range(400)}
    owned = {"all": {f"p{k:02d}" for k in range(30)}, "most": {f"p{k:02d}" for k in range(26)}, "one": {"p00"}, "none sold": {"q"}}
    together = defaultdict(Counter)
    for items in orders.values():
        for a in items:
            together[a].update(items - {a})
    want = set()
    for customer, items in owned.items():
        best = {}
        for own in sorted(items):
            for other, n in together[own].items():
                if other not in items and n > best.get(other, (0,))[0]:
                    best[other] = (n, own)
        want |= {(customer, p, n) for p, (n, _) in sorted(best.items(), key=lambda x: (-x[1][0], x[0]))[:5]}
    sold = spark.createDataFrame([(str(o), p) for o, items in orders.items() for p in items], "order_id string, product_id string")
    held = spark.createDataFrame([(c, p) for c, items in owned.items() for p in items], "customer_id string, product_id string")
    found = defaultdict(Counter)
    for row in cross_sell.free_partners(held, cross_sell.partner_table(sold), reach=2).collect():
        found[row.customer_id][row.product_id] = max(found[row.customer_id][row.product_id], row.orders)
    assert {(c, p, n) for c, offers in found.items() for p, n in sorted(offers.items(), key=lambda x: (-x[1], x[0]))[:5]} == want


def test_account_with_quiet_months_and_rows_left_out(spark, scratch):
    # Made-up ledger: gaps, a repayment of 0, amounts beyond the limit, and a holder with very many entries.
    ledger = [("spend", 1, "A", "05-Nov-20", 100), ("repayment", 1, "A", "07-nov-20", 30), ("spend", 2, "A", " 01-Feb-21 ", 900), ("repayment", 2, "A", "02-Mar-21", 0),
              ("repayment", 3, "A", "02-Apr-21", 2000), ("spend", 3, None, "01-Jan-20", 1), ("spend", 4, "Z", "01-Jan-20", 1), ("spend", 5, "A", "31-Feb-20", 1),
              ("fee", 6, "A", "01-Jan-19", 1)]
    ledger += [("spend", 10 + k, "B", f"{k % 28 + 1:02d}-Jan-{k % 2 + 70}", 1) for k in range(5000)]
    spark.createDataFrame([(k, n, c, m, None, Decimal(a)) for k, n, c, m, a in ledger],
                          "kind string, sl_no long, customer string, month string, spend_type string, amount decimal(14,2)").write.parquet(f"{scratch}/card_ledger.parquet")
    spark.createDataFrame([(1, "A", Decimal(501)), (2, "B", Decimal(3000))], "customer_no long, customer string, credit_limit decimal(14,2)") \
        .write.parquet(f"{scratch}/card_holders.parquet")
    rows = publish.account_months(spark, scratch, f"{scratch}/out").orderBy("customer_no", "month").collect()
    number = lambda r: (r.month, float(r.spent), float(r.repaid), float(r.balance), r.over_limit, r.months_unpaid)
    assert [number(r) for r in rows if r.customer_no == 1] == [
        (dt.date(2020, 11, 1), 100, 30, 70, False, 0), (dt.date(2020, 12, 1), 0, 0, 70, False, 1), (dt.date(2021, 1, 1), 0, 0, 70, False, 2),
        (dt.date(2021, 2, 1), 250.5, 0, 320.5, False, 3), (dt.date(2021, 3, 1), 0, 0, 320.5, False, 4), (dt.date(2021, 4, 1), 0, 501, -180.5, False, 0)]
    busy = [number(r) for r in rows if r.customer_no == 2]
    assert len(busy) == 13 and busy[0] == (dt.date(1970, 1, 1), 2500, 0, 2500, False, 1) and busy[-1] == (dt.date(1971, 1, 1), 2500, 0, 5000, True, 13)
    left_out = published(spark, f"{scratch}/out", "left_out").collect()
    assert {(r.sl_no, r.reason) for r in left_out} == {(3, "no customer"), (4, "unknown customer"), (5, "unreadable month")}
    assert not card_accounts.account_months(card_accounts.account_entries(spark, scratch).limit(0)).count()


def test_ids_are_numbered_in_their_order(spark):
    """Numbers stand in for ids, so ties between them must fall as between the ids."""
    rows = spark.createDataFrame([("b",), ("a",), (None,), ("c",), ("b",), ("B",)], "product_id string")
    assert sorted((r.number, r.product_id) for r in cross_sell.numbered(rows, "product_id").collect()) == [(1, "B"), (2, "a"), (3, "b"), (4, "c")]

"""Product rules, demand forecasts and customer cohorts on made-up sales, with brute force and hand-worked values."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from retailstar.operators.baskets import cross_sell_rules
from retailstar.plans import demand, recommend, reports
from retailstar.plans.star import Star

FACT = "order_id long, product_id long, customer_id long, order_date timestamp_ntz, quantity_ordered int, total_sales int"


def star_of(fact):
    return Star(customers=None, products=None, stores=None, suppliers=None, fact=fact)


def test_rules_match_brute_force(spark):
    rng = random.Random(2)
    orders = [set(rng.choices(range(12), range(1, 13), k=rng.randrange(1, 7))) for _ in range(400)]
    orders += [{1, 2, 3, 4}] * 11 + [set(range(100, 160))]  # one very large order, which stays whole
    rows = [(i, product) for i, order in enumerate(orders) for product in [*order, min(order)]]
    got = cross_sell_rules(spark.createDataFrame(rows, "order_id long, product_id long")).collect()
    count = {items: sum(set(items) <= order for order in orders) for size in range(1, 7) for items in combinations(range(12), size)}
    expected = {}
    for items, found in count.items():
        if len(items) > 1 and found >= 10:
            for item in items:
                others = tuple(x for x in items if x != item)
                confidence = found / count[others]
                expected[others, item] = (found, confidence, confidence / (count[item,] / len(orders)))
    assert max(len(others) for others, _ in expected) >= 3
    assert len(got) == len(expected)
    for row in got:
        assert (row.order_count, row.confidence, row.lift) == pytest.approx(expected[tuple(row.antecedent_ids), row.consequent_id])
    assert cross_sell_rules(spark.createDataFrame([], "order_id long, product_id long")).count() == 0


def test_forecast_by_hand_ignores_later_rows(spark):
    rows = [(1, product, 1, dt.datetime(2020, month, 3), units, 0) for month in range(1, 7) for product, units in ((1, 30), (2, 10))]
    rows += [(2, 3, 1, dt.datetime(19, 5, 1), 7, 0), (3, 1, 1, dt.datetime(2020, 8, 31, 23, 59), 5, 0), (4, 1, 1, dt.datetime(2020, 8, 1), -2, 0),
             (5, 9, 1, dt.datetime(2020, 7, 1), 4, 0)]
    fact = spark.createDataFrame(rows, FACT)
    got = {(row.product_id, row.month.month): (row.forecast_units, row.actual_units) for row in demand.product_demand_forecast(fact).collect()}
    assert set(got) == {(product, month) for product in (1, 2, 3) for month in range(7, 13)}
    assert got[1, 8] == (pytest.approx(30), 3) and got[2, 12] == (pytest.approx(10), 0) and got[3, 7] == (0, 0)
    early = demand.product_demand_forecast(fact.where("order_date < '2020-07-01'")).collect()
    assert {(row.product_id, row.month.month): row.forecast_units for row in early} == {key: value[0] for key, value in got.items()}


def test_forecast_beats_the_plain_guess(spark, data_root):
    from retailstar.plans.jobs import enrich_transactions
    fact = enrich_transactions(spark, f"{data_root}/sf0.01").select("product_id", "order_date", "quantity_ordered")
    plain = fact.where("order_date >= '2020-01-01' and order_date < '2020-07-01'").groupBy("product_id").agg((F.sum("quantity_ordered") / 6).alias("plain"))
    both = demand.product_demand_forecast(fact).join(plain, "product_id", "left").fillna(0, ["plain"])
    errors = both.agg(*[F.sqrt(F.avg((F.col(name) - F.col("actual_units")) ** 2)) for name in ("forecast_units", "plain")]).first()
    assert errors[0] <= errors[1] * 1.1


def test_recommendations_match_brute_force(spark):
    """Made-up orders in which products 1 and 30 go together; one customer has bought nearly everything."""
    rng = random.Random(3)
    orders = [(i, rng.randrange(1, 40), set(rng.choices(range(30), range(30, 0, -1), k=rng.randrange(1, 5)))) for i in range(500)]
    orders += [(500 + i, 100 + i, {1, 30}) for i in range(40)] + [(600, 0, set(range(28))), (601, 200, {1})]
    early, late = dt.datetime(2020, 6, 30, 23, 59), dt.datetime(2020, 7, 1)
    rows = [(order, product, customer, early, 1, 1) for order, customer, products in orders for product in products]
    got = {}
    for extra in ([], [(900, 77, 1, late, 1, 1), (901, 2, 300, late, 1, 1)]):
        found = recommend.customer_recommendations(spark.createDataFrame(rows + extra, FACT)).collect()
        assert not got or got == {(row.customer_id, row["rank"]): row.product_id for row in found}
        got = {(row.customer_id, row["rank"]): row.product_id for row in found}

    count = {p: sum(p in items for _, _, items in orders) for p in range(31)}
    boost = {}
    for a, b in combinations(range(31), 2):
        both, chance = sum({a, b} <= items for _, _, items in orders), count[a] * count[b] / len(orders)
        if both >= recommend.MIN_ORDERS and both - chance > recommend.DEVIATIONS * chance ** 0.5:
            boost[a, b] = boost[b, a] = (both - chance) / (chance + recommend.SHRINK)
    assert (1, 30) in boost
    expected = {}
    for customer in {customer for _, customer, _ in orders}:
        bought = set().union(*(items for _, buyer, items in orders if buyer == customer))
        score = {p: count[p] * (1 + max(boost.get((q, p), 0) for q in bought)) for p in count if p not in bought}
        best = sorted(score, key=lambda p: (-score[p], -count[p], p))[:10]
        expected |= {(customer, rank): product for rank, product in enumerate(best, 1)}
    assert got == expected
    assert recommend.customer_recommendations(spark.createDataFrame([], FACT)).count() == 0


def test_linked_offers_leave_out_what_cannot_be_among_the_best(spark):
    """Product 0 has links to 100 others, of which three score as high as the customer needs."""
    products = spark.createDataFrame([(p, p) for p in range(101)], "product_id long, orders long")
    links = spark.createDataFrame([(0, p, 1.0) for p in range(1, 101)], "product_id long, other_id long, boost double")
    bought = spark.createDataFrame([(7, 0), (8, 50)], "customer_id long, product_id long")
    least = spark.createDataFrame([(7, 196), (8, 1)], "customer_id long, least long")
    got = recommend.linked_offers(bought, links, products, least).collect()
    assert sorted(map(tuple, got)) == [(7, 98, 1.0), (7, 99, 1.0), (7, 100, 1.0)]


def test_recommendations_hit_like_the_plain_guess(spark, data_root):
    from retailstar.plans.jobs import enrich_transactions
    fact = enrich_transactions(spark, f"{data_root}/sf0.01").select("customer_id", "product_id", "order_id", "order_date").checkpoint()
    old, later = (fact.where(f"order_date {side} '2020-07-01'") for side in ("<", ">="))
    bought, popular = {}, {}
    for row in old.collect():
        bought.setdefault(row.customer_id, set()).add(row.product_id)
        popular.setdefault(row.product_id, set()).add(row.order_id)
    order = sorted(popular, key=lambda p: (-len(popular[p]), p))
    guess = {(customer, p) for customer, own in bought.items() for p in [p for p in order if p not in own][:10]}
    sold = {tuple(row) for row in later.select("customer_id", "product_id").distinct().collect()}
    got = {(row.customer_id, row.product_id) for row in recommend.customer_recommendations(fact).collect()}
    print(len(got & sold), len(guess & sold))
    assert len(got) == len(guess) and len(got & sold) >= 0.9 * len(guess & sold) - 10


def test_cohorts_by_hand(spark):
    rows = [(1, 5, 1, dt.datetime(2019, 1, 31), 1, 10), (1, 5, 1, dt.datetime(2019, 1, 31), 1, 10), (2, 5, 1, dt.datetime(2019, 2, 1), 1, 5),
            (3, 5, 2, dt.datetime(2019, 1, 2), 1, 4), (4, 5, 2, dt.datetime(2020, 1, 1), -1, -4), (5, 5, 3, dt.datetime(19, 3, 1), 1, 1)]
    got = sorted(tuple(row) for row in reports.customer_cohort_retention(star_of(spark.createDataFrame(rows, FACT))).collect())
    january = dt.date(2019, 1, 1)
    assert got == [(dt.date(19, 3, 1), 0, 1, 1, 1.0, 1.0), (january, 0, 2, 2, 1.0, 24.0), (january, 1, 2, 1, 0.5, 5.0), (january, 12, 2, 1, 0.5, -4.0)]


def test_segments_by_hand(spark):
    """Ten customers; half of them spent the same."""
    rows = [(i, 5, i, dt.datetime(2019, 1, 1 + i), 1, 10 if i < 5 else 10 * i) for i in range(10)] + [(50, 5, 0, dt.datetime(2018, 1, 1), 1, 0)]
    got = {row.customer_id: tuple(row)[2:] for row in reports.customer_segments(star_of(spark.createDataFrame(rows, FACT))).collect()}
    assert {i: row[2] for i, row in got.items()} == {i: 1 + i // 2 for i in range(10)}
    assert got[0] == (2, 10.0, 1, 5, 1) and got[4][-1] == 1 and got[5] == (1, 50.0, 3, 1, 3) and got[9][-1] == 5
    assert reports.customer_segments(star_of(spark.createDataFrame([], FACT))).count() == 0


def test_returns_by_hand(spark):
    rows = [(1, 5, 1, dt.datetime(2019, 1, 1, 23, 50), 2, 20), (2, 5, 1, dt.datetime(2019, 1, 1, 23, 50), 1, 10), (2, 5, 1, dt.datetime(2019, 1, 1, 23, 50), 1, 10),
            (3, 5, 1, dt.datetime(2019, 1, 2, 0, 10), -1, -10), (4, 5, 1, dt.datetime(2019, 1, 2, 0, 10), 1, 10), (5, 5, 1, dt.datetime(2019, 1, 2, 0, 11), -1, -10),
            (6, 5, 1, dt.datetime(2019, 1, 1, 23, 50), -1, -10), (7, 5, 2, dt.datetime(2019, 3, 1), -1, -10), (8, 5, 2, dt.datetime(2019, 2, 1), 0, 0)]
    got = {row.order_id: tuple(row)[6:] for row in reports.match_returns(star_of(spark.createDataFrame(rows, FACT))).collect()}
    assert got == {3: (2, dt.datetime(2019, 1, 1, 23, 50), 1), 5: (4, dt.datetime(2019, 1, 2, 0, 10), 0), 6: (None,) * 3, 7: (None,) * 3}

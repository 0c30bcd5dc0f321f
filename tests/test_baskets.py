"""Recommendations and product pairs, on purchases made up for the tests and on held-out months."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from lakeforge import schemas
from lakeforge.operators import baskets
from lakeforge.plans import jobs
from lakeforge.plans.inputs import silver
from tests.fixture_tables import ts


def _frames(spark, bought):
    lines = [(k, k, product, 1) for k, (_, product) in enumerate(bought)]
    heads = [(k, ts("2024-05-01"), customer, "SHIPPED") for k, (customer, _) in enumerate(bought)]
    return spark.createDataFrame(lines, schemas.ORDER_LINES), spark.createDataFrame(heads, schemas.ORDER_HEADERS)


def _by_customer(found):
    out = defaultdict(list)
    for r in found.orderBy("customer_id", "position").collect():
        assert r.position == len(out[r.customer_id]) + 1
        assert not out[r.customer_id] or r.score <= out[r.customer_id][-1][1]
        out[r.customer_id].append((r.product_id, r.score))
    return {c: [p for p, _ in rows] for c, rows in out.items()}


def test_recommendations_stay_in_the_group(spark):
    draw = random.Random(1)
    bought = {(c, 100 * (c % 4) + draw.randint(0, 59)) for c in range(300) for _ in range(8)}
    bought |= {(999, 100 * g + p) for g in range(4) for p in range(55)}  # buys nearly everything
    found = _by_customer(baskets.product_recommendations(*_frames(spark, sorted(bought))))
    assert len(found) == 301
    for customer, products in found.items():
        assert not {(customer, p) for p in products} & bought and len(set(products)) == len(products)
        assert len(products) == 10 and (customer == 999 or all(p // 100 == customer % 4 for p in products))


def test_few_products_are_all_recommended(spark):
    found = _by_customer(baskets.product_recommendations(*_frames(spark, [(1, 1), (1, 2), (2, 2), (3, 3), (3, 2)]), k=10))
    assert found == {1: [3], 2: [1, 3], 3: [1]}
    assert baskets.product_recommendations(*_frames(spark, [(1, 1)]), as_of="2020-01-01").isEmpty()


@pytest.mark.parametrize("as_of", ["2024-03-01", "2024-09-01"])
def test_hits_in_held_out_months(spark, sf_mid, as_of):
    lines, heads = silver(spark, sf_mid, "order_lines"), silver(spark, sf_mid, "order_headers")
    before, all_ = ({tuple(r) for r in baskets.purchases(lines, heads, day).collect()} for day in (as_of, "2100-01-01"))
    new, buyers = all_ - before, Counter(p for _, p in before)
    ranked, owned = sorted(buyers, key=lambda p: (-buyers[p], p)), defaultdict(set)
    for c, p in before:
        owned[c].add(p)
    usual = sum((c, p) in new for c, own in owned.items() for p in [p for p in ranked if p not in own][:10])
    found = _by_customer(baskets.product_recommendations(lines, heads, as_of))
    assert len(new) > 1000 and sum((c, p) in new for c, products in found.items() for p in products) >= 0.8 * usual


@pytest.mark.parametrize("block", [256, 3])
def test_pairs_match_all_combinations(spark, block):
    draw = random.Random(5)
    lines = [(k, draw.choice([None, *range(60)]), draw.choice([None, *range(25)]), 1) for k in range(700)]
    orders = defaultdict(set)
    for _, order, product, _ in lines:
        if order is not None and product is not None:
            orders[order].add(product)
    want = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    found = baskets.product_pair_co_purchase(spark.createDataFrame(lines, schemas.ORDER_LINES), block=block).collect()
    assert {(r.product_a, r.product_b): r.orders for r in found} == {p: n for p, n in want.items() if n >= 2} and found


def test_registered_pairs(spark, sf_small):
    assert jobs.product_pair_co_purchase(spark, sf_small).columns == ["product_a", "product_b", "orders"]

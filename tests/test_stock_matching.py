"""Age of stock and fill dates against queues, on rows made up for the tests."""

import datetime as dt
import random
from collections import defaultdict, deque

import pytest

from lakeforge import schemas
from lakeforge.operators import inventory
from tests.compare import assert_same_rows

DAY = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def movements():
    draw = random.Random(2)
    kinds = ["INBOUND", "INBOUND", "OUTBOUND", "inbound", None]
    when = lambda: DAY + dt.timedelta(days=draw.randint(0, 30), hours=draw.choice([0, 0, 9]))
    return [(k, draw.choice([1, 1, 2, 3, None]), when(), draw.choice(kinds), draw.randint(1, 30)) for k in range(500)]


def test_lots_match_a_queue(spark, movements):
    lots, used = defaultdict(deque), defaultdict(int)
    for key, product, when, kind, n in sorted(movements, key=lambda m: (m[2], m[0])):
        if product and kind == "INBOUND":
            lots[product].append([key, product, when, n, n])
        elif product and kind == "OUTBOUND":
            used[product] += n
    for product, n in used.items():
        while n and lots[product]:
            taken = min(n, lots[product][0][4])
            lots[product][0][4] -= taken
            n -= taken
            if not lots[product][0][4]:
                lots[product].popleft()
    df = spark.createDataFrame(movements, schemas.INVENTORY_MOVEMENTS)
    found = [tuple(r) for r in inventory.stock_age_lots(df).collect()]
    assert_same_rows(found, [tuple(lot) for queue in lots.values() for lot in queue])
    last = {r.product_id: r.stock_on_hand for r in inventory.inventory_stock_on_hand(df).orderBy("date").collect()}
    for product, stock in last.items():
        assert sum(lot[4] for lot in found if lot[1] == product) == max(0, stock)


@pytest.mark.parametrize("block", [1_000_000, 13])
def test_fill_dates_match_a_loop(spark, movements, block):
    draw = random.Random(3)
    heads = [(k, draw.choice([None, DAY + dt.timedelta(days=draw.randint(-3, 33))]), 1, "SHIPPED") for k in range(150)] + [(5, DAY, 1, "CANCELLED")]
    lines = [(k, draw.randint(0, 170), draw.choice([1, 1, 2, 9]), draw.randint(1, 25)) for k in range(400)]
    dates = {}
    for order, when, *_ in heads:
        if when:
            dates[order] = min(dates.get(order, when), when)
    received = defaultdict(lambda: defaultdict(int))
    for _, product, when, kind, n in movements:
        if product and kind == "INBOUND":
            received[product][when.date()] += n
    want, so_far = [], defaultdict(int)
    for key, order, product, n in sorted((line for line in lines if line[1] in dates), key=lambda line: (dates[line[1]], line[0])):
        so_far[product] += n
        have, filled, day = 0, None, dates[order].date()
        for when in sorted(received[product]):
            have += received[product][when]
            if have >= so_far[product]:
                filled = max(when, day)
                break
        want.append((key, product, day, n, filled, (filled - day).days if filled else None))
    frames = (spark.createDataFrame(rows, schema) for rows, schema in ((lines + lines[:9], schemas.ORDER_LINES), (heads, schemas.ORDER_HEADERS), (movements, schemas.INVENTORY_MOVEMENTS)))
    assert_same_rows([tuple(r) for r in inventory.order_fill_dates(*frames, block=block).collect()], want)


def test_fill_dates_go_through_a_product_once(spark, movements):
    """A window that ends with the last row would read the rest of a best seller again for each of its rows."""
    frames = [spark.createDataFrame([], schema) for schema in (schemas.ORDER_LINES, schemas.ORDER_HEADERS)]
    found = inventory.order_fill_dates(*frames, spark.createDataFrame(movements, schemas.INVENTORY_MOVEMENTS))
    plan = found._jdf.queryExecution().analyzed().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan

"""Returns, baskets, recommendations and shifted messages, also with one hot key."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import pytest

from tillflow.operators.baskets import items_bought_together
from tillflow.operators.recommend import purchases, recommend_items
from tillflow.operators.returns import match_returns
from tillflow.plans import analytics_jobs
from tillflow.schemas import  SOURCE_SCHEMA
from tillflow.sinks.keyed_table import describe_namespace


def made_up_lines(rng: random.Random, n: int) -> list[tuple]:
    """Source lines invented for the test; one buyer has most of them."""
    lines = []
    for row_no in range(n):
        at = datetime.datetime(2026, 2, 27, 22) + datetime.timedelta(minutes=rng.randrange(0, 400, 7))
        text = at.strftime("%a %b %d %H:%M:%S IST %Y")
        text = rng.choice([text] * 20 + ["Sun Jan 00 00:00:00 IST 0000", "Mon Feb 30 10:00:00 IST 2026", None])
        user, item = rng.choice([7] * 12 + [8, -1, None]), rng.choice([1, 1, 1, 2, 3, None])
        price = rng.choice([1.5, 2.25, None])
        lines.append((row_no, user, 1, text, item, "MUG", rng.choice([-2, -1, 1, 3, 0, None]), price, "France"))
    return lines


def test_returns_match_a_plain_search(spark):
    lines = made_up_lines(random.Random(6), 1500)

    def clock(text):
        try:
            return datetime.datetime.strptime(text[4:20] + text[-4:], "%b %d %H:%M:%S %Y")
        except (TypeError, ValueError):
            return None

    expected = {}
    sales = [(clock(x[3]), x) for x in lines if (x[6] or 0) > 0 and clock(x[3])]
    for line in lines:
        if (line[6] or 0) >= 0:
            continue
        row_no, user, at = line[0], line[1], clock(line[3])
        fit = [(t, s[0], s[7]) for t, s in sales
               if at and user not in (None, -1) and line[4] and (s[1], s[4]) == (user, line[4]) and t <= at]
        sale = max(fit, key=lambda f: f[:2], default=(None, None, None))
        expected[row_no] = (sale[1], -line[6] * sale[2] if sale[2] is not None else None)
    found = match_returns(spark.createDataFrame(lines, SOURCE_SCHEMA)).collect()
    assert len(found) == len(expected)
    assert {r.row_no: (r.sale_row_no, r.refund) for r in found} == expected


@pytest.mark.parametrize("small", [2, 10, 300])
def test_pairs_with_very_large_baskets(spark, small):
    rng = random.Random(4)
    baskets = {b: set(rng.sample(range(1, 60), rng.randrange(1, 9))) for b in range(1, 80)}
    baskets |= {100: set(range(1, 3000)), 101: set(range(40, 70)), 102: set(range(55, 90))}
    rows = [(b, i) for b, items in baskets.items() for i in items for _ in range(1 + i % 2)]
    rows += [(0, 1), (0, 2), (5, 0)]
    held = Counter(i for items in baskets.values() for i in items)
    n = len(baskets)
    expected = {}
    for x in range(1, 91):
        for y in range(x + 1, 91):
            both = sum(x in items and y in items for items in baskets.values())
            if both >= 2:
                expected[x, y] = (both, both * n / (held[x] * held[y]))
    found = items_bought_together(spark.createDataFrame(rows, "transaction_id int, item_code int"), small).collect()
    assert len(found) == len(expected)
    for r in found:
        assert (r.baskets, r.lift) == pytest.approx(expected[r.item_code, r.other_item_code])


def test_recommendations_beat_the_most_popular_items(spark):
    """Buyers of two tastes; one purchase of each is held out and has to be found again."""
    rng = random.Random(9)
    rows, held_out = [], {}
    for user in range(2, 122):
        taste = range(1, 31) if user % 3 else range(31, 61)
        items = rng.sample(taste, 12)
        held_out[user] = items.pop()
        rows += [(user, item, basket) for item in items for basket in range(rng.randrange(1, 3))]
    rows += [(1, 5, 1), (0, 6, 1), (9, 0, 1)]
    bought = purchases(spark.createDataFrame(rows, "user_id int, item_code int, transaction_id int"))
    found = recommend_items(bought, n=10).collect()
    per_user = Counter(r.user_id for r in found)
    assert per_user == dict.fromkeys(held_out, 10)
    had = {(u, i) for u, i, _ in rows}
    assert not any((r.user_id, r.item_code) in had for r in found)
    hits = sum(held_out[r.user_id] == r.item_code for r in found)
    popular = [i for i, _ in Counter(i for _, i, _ in rows if i).most_common()]
    by_popularity = sum(
        held_out[u] in [i for i in popular if (u, i) not in had][:10] for u in held_out
    )
    assert hits > 1.2 * by_popularity


def test_recommendations_for_all_known_buyers(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/stored_txns.parquet")
    users = purchases(rows).select("user_id").distinct().count()
    found = analytics_jobs.item_recommendations_job(spark, small_dir)
    assert found.select("user_id").distinct().count() == users > 0
    assert found.groupBy("user_id", "item_code").count().where("count > 1").count() == 0


def test_a_missing_namespace_is_an_error(spark):
    with pytest.raises(Exception, match="not_there"):
        describe_namespace(spark, "not_there")


def test_an_empty_table_is_listed(spark, scratch_dir):
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS tillflow_listed LOCATION '{scratch_dir}/ns'")
    spark.sql("CREATE TABLE tillflow_listed.nothing (id STRING, n INT) USING parquet "
              f"LOCATION '{scratch_dir}/nothing' TBLPROPERTIES ('primary_key' = 'id')")
    spark.range(1).createOrReplaceTempView("a_view")
    assert [tuple(r) for r in describe_namespace(spark, "tillflow_listed").collect()] == [
        ("tillflow_listed", "nothing", 2, "id")
    ]
    assert spark.table("nothing").count() == 0
    spark.sql("USE default")

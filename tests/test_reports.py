"""Report rules on small rows built here, with NULL, NaN and odd texts."""

from __future__ import annotations

import math

from tillflow.operators.reports import (
    country_totals,
    numeric_country_rows,
    quality_report,
    unit_price_outliers,
)
from tillflow.schemas import RESULT_SCHEMA

NAN = float("nan")


def _stored(spark, rows):
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def _row(i, country="France", qty=1, cost=1.0, total=1.0, item=5, desc="MUG", time="T"):
    return (f"id{i:03d}", 1, 10, time, item, desc, qty, cost, country, total)


def test_revenue_is_null_without_totals_and_nan_with_one(spark):
    # Rows made up for the test.
    rows = [
        _row(1, "A", total=None, cost=None), _row(2, "A", total=None, cost=None),
        _row(3, "B", total=2.0), _row(4, "B", total=NAN, cost=NAN),
        _row(5, "C", total=1.5), _row(6, "C", total=None, cost=None),
        _row(7, "united kingdom"), _row(8, "United Kingdom"), _row(9, ""),
    ]
    got = {r.country: r for r in country_totals(_stored(spark, rows)).collect()}
    assert got["A"].revenue is None and got["A"].lines == 2
    assert math.isnan(got["B"].revenue)
    assert got["C"].revenue == 1.5
    assert {"united kingdom", "United Kingdom", ""} <= set(got)


def test_numeric_country_rows(spark):
    countries = ["1.38", "6", "-0.5", " 6 ", "nan", "inf", "", "France", "1.", "+2", "1e3"]
    rows = [_row(i, c) for i, c in enumerate(countries)]
    got = sorted(r.country for r in numeric_country_rows(_stored(spark, rows)).collect())
    assert got == sorted(["1.38", "6", "-0.5", " 6 "])


def test_quality_report_counts_exact_texts(spark):
    rows = [
        _row(1, "unknown"), _row(2, "Unknown"), _row(3, ""), _row(4, desc="nan"),
        _row(5, time="Sun Jan 00 00:00:00 IST 0000"), _row(6, total=None, cost=None),
        _row(7, total=NAN, cost=NAN), _row(8, total=-1.0, cost=-1.0), _row(9, qty=0, total=0.0),
    ]
    (r,) = quality_report(_stored(spark, rows)).collect()
    assert (r.rows, r.unknown_country, r.empty_country, r.nan_description, r.sentinel_time) == (9, 1, 1, 1, 1)
    assert (r.null_total, r.nan_total, r.negative_total, r.zero_quantity) == (1, 1, 1, 1)


def test_typical_price_is_the_lower_median_of_positive_finite_prices(spark):
    prices = [1.0, 2.0, 3.0, 100.0, 0.1, 0.0, -5.0, NAN, float("inf"), None]
    rows = [_row(i, cost=p, total=p) for i, p in enumerate(prices)]
    got = {r.id: r for r in unit_price_outliers(_stored(spark, rows)).collect()}
    # Finite positive prices 0.1, 1, 2, 3, 100: the 3rd smallest is 2.0.
    assert {r.typical for r in got.values()} == {2.0}
    assert sorted(r.cost_per_item for r in got.values()) == [0.1, 100.0]

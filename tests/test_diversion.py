from datetime import date

import pytest

from demandcast import MonthSpan
from demandcast.analysis.diversion import (
    compute_diversion_shares,
    forecast_diverted_demand,
)
from tests.support import make_df

SITES = ["main", "east", "west"]
APRIL, MAY = date(2025, 4, 1), date(2025, 5, 1)
VISITS_SCHEMA = "practice_id long, site string"


def test_closed_site_demand_is_diverted_by_practice_visit_shares(spark):
    visit_counts = {(1, "east"): 4, (1, "main"): 1, (1, "west"): 3, (2, "east"): 2}
    visit_counts |= {(None, "east"): 2, (None, "west"): 9, (1, None): 50}
    visits_df = make_df(
        spark, VISITS_SCHEMA, [key for key, n in visit_counts.items() for _ in range(n)]
    )
    forecast_rows = [
        ("east", APRIL, 50),
        ("east", APRIL, 30),
        ("main", APRIL, 7),
        ("west", APRIL, None),
    ]
    forecast_df = make_df(
        spark, "site string, month_start date, forecast long", forecast_rows
    )

    shares_df = compute_diversion_shares(visits_df, SITES, "main")
    rows = forecast_diverted_demand(
        forecast_df, shares_df, SITES, MonthSpan(APRIL, MAY)
    ).collect()
    result = {row[:3]: row[3:] for row in rows}
    assert len(rows) == 8
    assert result["east", "west", APRIL] == pytest.approx((80, 0, 3 / 8, 30))
    assert result["east", "main", APRIL] == pytest.approx((80, 7, 5 / 8, 57))
    assert result["west", "east", MAY] == pytest.approx((0, 0, 3 * 0.8 / 12, 0))


def test_all_demand_diverts_to_fallback_site_without_visits(spark):
    shares = compute_diversion_shares(
        make_df(spark, VISITS_SCHEMA, []), SITES, "main"
    ).collect()
    assert {row[1:] for row in shares} == {("main", 1.0), ("east", 0.0), ("west", 0.0)}

"""Approximate marts against the exact ones."""

import pytest

from turnstile import runs

KEYS_EVENTS = ["event_id", "event_name", "category_name", "category_group", "venue_name",
               "venue_city", "sale_year"]
KEYS_VENUES = ["venue_id", "venue_name", "venue_city", "venue_state", "venue_seats"]


def _within(approx, exact):
    if exact < 20:
        return abs(approx - exact) <= 1
    return abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_events_within_bound(spark, data_root, which):
    d = f"{data_root}/{which}"
    exact = {tuple(r[k] for k in KEYS_EVENTS): r for r in runs.mart_top_events(spark, d).collect()}
    approx = {tuple(r[k] for k in KEYS_EVENTS): r for r in runs.approx_top_events(spark, d).collect()}
    assert exact.keys() == approx.keys()
    for key, a in approx.items():
        e = exact[key]
        assert _within(a["total_sales"], e["total_sales"]), key
        for c in ["total_tickets_sold", "gross_revenue", "net_revenue"]:
            assert a[c] == e[c]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_venues_within_bound(spark, data_root, which):
    d = f"{data_root}/{which}"
    exact = {tuple(r[k] for k in KEYS_VENUES): r for r in runs.mart_venue_performance(spark, d).collect()}
    approx = {tuple(r[k] for k in KEYS_VENUES): r for r in runs.approx_venue_performance(spark, d).collect()}
    assert exact.keys() == approx.keys()
    for key, a in approx.items():
        e = exact[key]
        assert _within(a["total_events"], e["total_events"]), key
        assert _within(a["total_sales"], e["total_sales"]), key
        for c in ["total_tickets_sold", "total_net_revenue", "avg_sale_revenue", "avg_seat_fill_rate"]:
            assert a[c] == e[c]

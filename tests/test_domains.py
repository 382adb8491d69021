"""Finance and delivery reports, and the funnel, on small built rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from silverline.plans.delivery import delivery_metrics
from silverline.plans.events import ordered_funnel
from silverline.plans.finance import reconcile_budgets


def test_budgets_are_read_and_matched(spark):
    ledger = spark.createDataFrame(
        [("2025-01", "OPEX-1", 1050), ("2025-01", "OPEX-1", -50), (None, "OPEX-1", 5), ("2025-02", "OPEX-2", 7)],
        "period string, account string, amount_cents long")
    budgets = spark.createDataFrame(
        [("2025-01", " opex-1\t", "+1,000.50"), ("2025-01", "OPEX-1", " -0.5 "), ("2025-01", "OPEX-1", "#REF!"),
         (None, "OPEX-1", None), ("2025-03", "OPEX-3", "8")], "period string, account string, budget string")
    found = {tuple(row)[:2]: tuple(row)[2:] for row in reconcile_budgets(ledger, budgets).collect()}
    assert found == {
        ("2025-01", "OPEX-1"): (Decimal("10.00"), Decimal("1000.00"), Decimal("-990.00"), 1),
        (None, "OPEX-1"): (Decimal("0.05"), None, None, 1),
        ("2025-02", "OPEX-2"): (Decimal("0.07"), None, None, 0),
        ("2025-03", "OPEX-3"): (None, Decimal("8.00"), None, 0)}


def test_delivery_counts_each_object_in_its_last_state(spark):
    # API responses made up for this test.
    deployment = '{"id": %d, "service": "web", "committed_at": "2025-01-01T00:00:00Z", "deployed_at": %s, "status": "%s"}'
    bodies = [("deployments", deployment % (1, "null", "running")),
              ("deployments", deployment % (1, '"2025-01-01T06:00:00+02:00"', "success")),
              ("deployments", deployment % (2, '"2025-01-02T00:00:00Z"', "failed")),
              ("incidents", '{"id": 1, "service": "web", "opened_at": "2025-01-02T00:00:00Z", '
                            '"restored_at": "2025-01-02T03:00:00Z"}'),
              ("incidents", '{"id": 2, "service": "idle", "opened_at": "2025-01-02T00:00:00Z"}'),
              ("deployments", "<html>"), ("deployments", None), ("deployments", '{"error": "busy"}')]
    fetched = dt.datetime(2025, 1, 3)
    records = spark.createDataFrame([(n, resource, fetched, body) for n, (resource, body) in enumerate(bodies)],
                                    "record_id long, resource string, fetched_at timestamp, body string")
    found = {row["service"]: tuple(row)[1:] for row in delivery_metrics(records).collect()}
    assert found == {"web": (1, 0.5, 4.0, 0.5, 3.0), "idle": (0, None, None, None, None)}


def test_funnel_matches_a_walk_through_each_users_events(spark):
    draw = random.Random(5)
    actions = ["view_item", "add_to_cart", "checkout"]
    start = dt.datetime(2025, 1, 1)
    rows = []
    for user in range(300):
        for _ in range(400 if user == 0 else draw.randint(1, 6)):  # one very busy user
            at = start + dt.timedelta(hours=6 * draw.randint(0, 15))
            rows.append((user, draw.randint(1, 2), draw.choice(actions), at, at.date()))
    silver = spark.createDataFrame(
        rows, "user_id int, product_id int, action string, timestamp timestamp, event_date date")
    reached: dict[tuple, int] = {}
    for user, product, action, _, _ in sorted(rows, key=lambda row: (row[3], actions.index(row[2]))):
        step = reached.setdefault((user, product), 0)
        if step < 3 and action == actions[step]:
            reached[user, product] = step + 1
    expected = {(product, *(sum(step >= least for (_, p), step in reached.items() if p == product)
                            for least in (1, 2, 3))) for product in (1, 2)}
    funnel = ordered_funnel(silver)
    assert {tuple(row) for row in funnel.collect()} == expected
    assert "Join" not in funnel._jdf.queryExecution().executedPlan().toString()

"""Silver and gold rules on small hand-built inputs (with dirty rows on purpose)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from silverline.functions import lenient_double
from silverline.plans import events, orders
from silverline.plans.customers import signups_by_email_domain

ORDERS_DDL = ("order_id bigint, user_id bigint, product_id bigint, amount string, "
              "status string, order_date timestamp_ntz")

# Made-up orders for the test: duplicates, bad amounts, null ids and statuses.
ORDER_ROWS = [
    (1, 1, 1, "10.50", "completed", "2024-01-01 08:00:00"),
    (1, 1, 1, "10.50", "completed", "2024-01-01 08:00:00"),
    (2, 1, 1, "20.25", "completed", "2024-01-01 23:59:59.999999"),
    (3, 1, 1, "5.00", "failed", "2024-01-01 12:00:00"),
    (4, 1, 1, "0", "completed", "2024-01-01 12:00:00"),
    (5, 1, 1, "-3.00", "completed", "2024-01-01 12:00:00"),
    (6, 1, 1, "abc", "completed", "2024-01-01 12:00:00"),
    (7, 1, 1, None, "completed", "2024-01-01 12:00:00"),
    (8, 1, 1, "7.00", "completed", "2024-01-02 00:00:00"),
    (None, 1, 1, "4.00", "completed", "2024-01-02 09:00:00"),
    (None, 1, 1, "4.00", "completed", "2024-01-02 09:00:00"),
    (9, 1, 1, "1.00", None, "2024-01-02 10:00:00"),
]


def test_further_source_columns_stay_with_their_row(spark):
    bronze = _orders(spark).withColumn("source_amount", F.col("amount"))
    plain, grown = orders.clean_orders(_orders(spark)), orders.clean_orders(bronze)
    assert grown.columns == [*plain.columns[:-1], "source_amount", "_processed_at"]
    assert sorted(map(str, grown.drop("source_amount", "_processed_at").collect())) \
        == sorted(map(str, plain.drop("_processed_at").collect()))
    assert grown.where(~lenient_double(F.col("source_amount")).eqNullSafe(F.col("amount"))).count() == 0


def test_declared_fields_reach_silver_events(spark):
    # Messages made up for the test.
    values = [('{"event_id": "a", "session_id": "s1", "page": 7}',), ('{"event_id": "b"}',), ("{bad",)]
    records = spark.createDataFrame(values, "value string")
    silver = events.clean_events(events.decode_records(records, {"session_id": "string", "page": "int"}))
    assert silver.columns == [*events.EVENT_COLUMNS, "session_id", "page", "event_date", "_processed_at"]
    assert {tuple(row) for row in silver.select("event_id", "session_id", "page").collect()} \
        == {("a", "s1", 7), ("b", None, None), (None, None, None)}


def _orders(spark, rows=ORDER_ROWS):
    parsed = [r[:5] + (dt.datetime.fromisoformat(r[5]),) for r in rows]
    return spark.createDataFrame(parsed, ORDERS_DDL)


def test_silver_orders_rules(spark):
    silver = orders.clean_orders(_orders(spark))
    assert silver.count() == 6
    assert silver.schema["order_date"].dataType.simpleString() == "date"
    stamps = silver.select("_processed_at").distinct().count()
    assert stamps == 1


def test_daily_sales_groups(spark):
    gold = orders.daily_sales(orders.clean_orders(_orders(spark)))
    got = {(r.order_date.isoformat(), r.status): (round(r.total_revenue, 2), r.total_orders)
           for r in gold.collect()}
    assert got == {
        ("2024-01-01", "completed"): (30.75, 2),
        ("2024-01-01", "failed"): (5.0, 1),
        ("2024-01-02", "completed"): (11.0, 1),
        ("2024-01-02", None): (1.0, 1),
    }


def test_dedup_runs_before_the_amount_filter(spark):
    # The survivor is the smallest copy: amount "-1" sorts before "5", so the order goes.
    rows = [(10, 1, 1, "5.00", "completed", "2024-01-01 00:00:00"),
            (10, 1, 1, "-1", "completed", "2024-01-01 00:00:00")]
    assert orders.clean_orders(_orders(spark, rows)).count() == 0
    quarantine = orders.orders_quarantine(_orders(spark, rows)).collect()
    assert sorted(r.reason for r in quarantine) == ["amount_not_positive", "duplicate"]


def test_nan_amount_stays_and_poisons_its_group(spark):
    rows = [(1, 1, 1, "NaN", "completed", "2024-01-01 00:00:00"),
            (2, 1, 1, "3", "completed", "2024-01-01 00:00:00")]
    gold = orders.daily_sales(orders.clean_orders(_orders(spark, rows))).first()
    assert gold.total_orders == 2 and gold.total_revenue != gold.total_revenue


def test_quarantine_plus_silver_is_the_source(spark):
    src = _orders(spark)
    assert orders.clean_orders(src).count() + orders.orders_quarantine(src).count() == src.count()


def _messages(spark, values):
    return spark.createDataFrame([(None if v is None else bytearray(v.encode()),) for v in values],
                                 "value binary")


# Made-up topic payloads for the test, including a malformed one.
MESSAGES = [
    '{"event_id":"evt_1","user_id":1,"product_id":1,"action":"view_item","timestamp":"2024-01-01T23:59:59.123456"}',
    '{"event_id":"evt_1","user_id":1,"product_id":1,"action":"view_item","timestamp":"2024-01-01T23:59:59.123456"}',
    '{"event_id":"evt_2","user_id":2,"product_id":1,"action":"view_item","timestamp":"2024-01-02T00:00:00"}',
    '{"event_id":"evt_3","user_id":2,"product_id":1,"action":"add_to_cart","timestamp":"2024-01-02T00:00:01","extra":true}',
    '{"event_id":"evt_4","user_id":3,"product_id":2,"action":"remove_from_cart","timestamp":"2024-01-02T00:00:02"}',
    '{"event_id":"evt_5","user_id":"7","product_id":3,"action":"checkout","timestamp":"nope"}',
    "{bad",
]


def test_event_layers_and_engagement(spark):
    bronze = events.decode_records(_messages(spark, MESSAGES))
    assert bronze.count() == 7
    silver = events.clean_events(bronze)
    assert silver.count() == 6
    gold = {r.product_id: (r.views, r.added_to_cart, r.checkouts)
            for r in events.product_engagement(silver).collect()}
    assert gold == {1: (2, 1, 0), 2: (0, 0, 0), 3: (0, 0, 1), None: (0, 0, 0)}


def test_event_date_is_the_utc_day(spark):
    silver = events.clean_events(events.decode_records(_messages(spark, MESSAGES[:1])))
    assert silver.first().event_date == dt.date(2024, 1, 1)


def test_email_domains_ignore_case_and_edge_blanks(spark):
    # Made-up addresses for the test.
    rows = [(1, "Ann@Example.com"), (2, " ann@example.com\t"), (3, "bob@EXAMPLE.COM"),
            (4, "no-at-sign"), (5, ""), (6, None), (7, "trailing@"), (8, "a@b@c.org")]
    users = spark.createDataFrame(rows, "user_id bigint, email string")
    got = {r.domain: (r.accounts, r.distinct_addresses)
           for r in signups_by_email_domain(users).collect()}
    assert got == {"example.com": (3, 2), None: (4, 2), "c.org": (1, 1)}

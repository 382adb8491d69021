"""Events: decoding topic records to bronze, silver cleaning, engagement and behaviour.

Bronze keeps one row per message, decoded permissively (see
``silverline.functions.json``). Silver keeps one row per ``event_id`` (all null ids
count as one id; the smallest copy survives when copies differ), adds ``event_date``
(the UTC calendar date of ``timestamp``) and stamps ``_processed_at``; it filters
nothing else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.functions import hour_start_utc, utc_date
from silverline.functions.json import event_fields, message_text, parse_event
from silverline.operators import count_by_value, deduplicate, stamp, summarize, top_k
from silverline.operators.sessions import sessionize

EVENT_COLUMNS = ["event_id", "user_id", "product_id", "action", "timestamp"]

# The engagement actions counted by gold, and their column names.
ENGAGEMENT_ACTIONS = {"view_item": "views", "add_to_cart": "added_to_cart", "checkout": "checkouts"}


def decode_records(records: DataFrame, further: dict[str, str] | None = None,
                   others: str | None = None) -> DataFrame:
    """Topic records (Kafka shape) -> bronze events, one row per record.

    ``further`` declares more message fields to keep, by name with their Spark type. ``others``
    names a column for those that nobody has declared.
    """
    text = message_text(F.col("value"))
    # Unpacked from an array of one, so that Spark parses each message once. It would otherwise put
    # the parsing in the place of every field and of every later condition on one.
    parsed = records.select(F.array(F.struct(text.alias("_text"), parse_event(text, further).alias("_event"))).alias("_parsed")) \
        .select(F.inline_outer("_parsed"))
    return parsed.select(*event_fields(F.col("_event"), F.col("_text"), further, others))


def clean_events(bronze: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Bronze events -> silver events; further columns of bronze stay as they are."""
    further = [name for name in bronze.columns if name not in EVENT_COLUMNS]
    survivors = deduplicate(bronze.select(*EVENT_COLUMNS, *further), ["event_id"])
    return stamp(survivors.withColumn("event_date", utc_date(F.col("timestamp"))), at=at)


def product_engagement(silver: DataFrame) -> DataFrame:
    """All-time view, cart and checkout counts per product (null product is a group).

    Counts are of events, compared exactly; other actions count nowhere but their
    product still gets a row of zeros.
    """
    return summarize(silver, ["product_id"], count_by_value("action", ENGAGEMENT_ACTIONS))


def top_products(engagement: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most viewed rows of the engagement table, most viewed first."""
    return top_k(engagement, k, F.col("views").desc(), F.col("product_id").asc_nulls_last())


def product_conversion_rates(engagement: DataFrame) -> DataFrame:
    """Cart and checkout events per view; null when a product has no views."""
    views = F.col("views")

    def rate(count: str):
        return F.when(views > 0, F.col(count).cast("double") / views.cast("double"))

    return engagement.select("product_id", "views", rate("added_to_cart").alias("cart_rate"),
                             rate("checkouts").alias("checkout_rate"))


def daily_product_engagement(silver: DataFrame) -> DataFrame:
    """Engagement counts per (event_date, product_id), with all events and removals."""
    measures = {"events": F.count(F.lit(1)),
                **count_by_value("action", {**ENGAGEMENT_ACTIONS, "remove_from_cart": "removals"})}
    return summarize(silver, ["event_date", "product_id"], measures).select(
        "event_date", "product_id", "events", "views", "added_to_cart", "checkouts", "removals")


def daily_active_users(silver: DataFrame) -> DataFrame:
    """Distinct non-null users and all events per event_date (null date is a group)."""
    return summarize(silver, ["event_date"], {
        "active_users": F.count_distinct("user_id"),
        "events": F.count(F.lit(1)),
    })


def hourly_action_counts(silver: DataFrame) -> DataFrame:
    """Events per (UTC hour, action as stored); rows without a time are left out."""
    timed = silver.where(F.col("timestamp").isNotNull())
    return summarize(timed.withColumn("hour_start", hour_start_utc(F.col("timestamp"))),
                     ["hour_start", "action"], {"events": F.count(F.lit(1))})


def _user_product_events(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                        & F.col("timestamp").isNotNull())


def cart_abandonment(silver: DataFrame) -> DataFrame:
    """Per product: users who carted it, and those with no checkout of it at or after
    their first cart addition. One grouped pass over (user, product)."""
    pairs = _user_product_events(silver).groupBy("user_id", "product_id").agg(
        F.min(F.when(F.col("action") == "add_to_cart", F.col("timestamp"))).alias("first_cart"),
        F.max(F.when(F.col("action") == "checkout", F.col("timestamp"))).alias("last_checkout"))
    carted = pairs.where(F.col("first_cart").isNotNull())
    abandoned = F.col("last_checkout").isNull() | (F.col("last_checkout") < F.col("first_cart"))
    out = carted.groupBy("product_id").agg(F.count(F.lit(1)).alias("carting_users"),
                                           F.count_if(abandoned).alias("abandoning_users"))
    return out.withColumn("abandonment_rate",
                          F.col("abandoning_users").cast("double") / F.col("carting_users"))


def ordered_funnel(silver: DataFrame) -> DataFrame:
    """Per product: users who viewed, then carted at or after the view, then checked out
    at or after the cart addition.

    A user bought when some cart addition has a view before it and a checkout after it.
    Events are first summed up per (user, product, day), so that a busy pair is split by
    day; a pair's days then tell which of them have a view before or a checkout after.
    """
    pair = ["user_id", "product_id"]
    in_day = Window.partitionBy(*pair, "event_date")
    days = Window.partitionBy(*pair).orderBy("event_date")

    def time_of(action: str) -> Column:
        return F.when(F.col("action") == action, F.col("timestamp"))

    steps = (_user_product_events(silver)
             .where(F.col("action").isin("view_item", "add_to_cart", "checkout"))
             .select(*pair, "event_date", time_of("add_to_cart").alias("cart"),
                     F.min(time_of("view_item")).over(in_day).alias("view"),
                     F.max(time_of("checkout")).over(in_day).alias("checkout")))
    per_day = steps.groupBy(*pair, "event_date").agg(
        F.min("view").alias("view"), F.max("checkout").alias("checkout"),
        F.min("cart").alias("first_cart"), F.max("cart").alias("last_cart"),
        F.bool_or(F.col("cart").between(F.col("view"), F.col("checkout"))).alias("all_steps"))
    viewed_before = F.count("view").over(days.rowsBetween(Window.unboundedPreceding, -1)) > 0
    checkout_later = F.count("checkout").over(days.rowsBetween(1, Window.unboundedFollowing)) > 0
    bought = (F.when(viewed_before & checkout_later, F.col("first_cart").isNotNull())
              .when(viewed_before, F.col("first_cart") <= F.col("checkout"))
              .when(checkout_later, F.col("view") <= F.col("last_cart"))
              .otherwise(F.col("all_steps")))
    users = per_day.withColumn("bought", bought).groupBy(*pair).agg(
        F.min("view").alias("view"), F.max("last_cart").alias("cart"),
        F.bool_or("bought").alias("bought")).where("view is not null")
    return users.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("cart") >= F.col("view")).alias("carted"),
        F.count_if("bought").alias("bought"))


def user_sessions(silver: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per user split by more than ``gap_minutes`` of inactivity."""
    timed = silver.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    sessions = sessionize(timed, "user_id", "timestamp", gap_minutes * 60, {
        "events": F.lit(1),
        "views": F.when(F.col("action") == "view_item", 1).otherwise(0),
        "checkouts": F.when(F.col("action") == "checkout", 1).otherwise(0),
    })
    return sessions.select("user_id", "session_start", "session_end", "events", "views",
                           "checkouts")

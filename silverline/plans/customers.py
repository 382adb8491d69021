"""Reports that join orders, events and accounts.

Each side is reduced to one row per join key before it is joined, so the joins move
summaries rather than raw rows. Join strategies are left to Spark: adaptive
execution turns a join into a broadcast only when the measured size of a side is
below ``spark.sql.autoBroadcastJoinThreshold``, and splits skewed partitions
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.functions import month_start
from silverline.operators import count_by_value
from silverline.plans.events import ENGAGEMENT_ACTIONS

# White space stripped from both ends of an email address (spaces and tabs).
_EDGE_BLANKS = r"^[ \t]+|[ \t]+$"


def user_order_summary(silver_orders: DataFrame, users: DataFrame) -> DataFrame:
    """Per buyer: order count, revenue, first and last order day and the account email."""
    per_user = (silver_orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count("order_id").alias("orders"),
        F.sum("amount").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date")))
    emails = users.select("user_id", "email")
    return per_user.join(emails, "user_id", "left").select(
        "user_id", "email", "orders", "revenue", "first_order_date", "last_order_date")


def signup_cohort_revenue(silver_orders: DataFrame, users: DataFrame) -> DataFrame:
    """Revenue and buyers by (signup month, order month).

    Orders are first summed per (user, order month); a user belongs to exactly one
    cohort, so after the join each row is one distinct buyer of its cell.
    """
    per_user_month = (silver_orders.where(F.col("user_id").isNotNull()
                                          & F.col("order_date").isNotNull())
                      .groupBy("user_id", month_start(F.col("order_date")).alias("order_month"))
                      .agg(F.count("order_id").alias("orders"), F.sum("amount").alias("revenue")))
    cohorts = (users.where(F.col("signup_date").isNotNull())
               .select("user_id", month_start(F.col("signup_date").cast("date")).alias("cohort_month")))
    joined = per_user_month.join(cohorts, "user_id")
    return joined.groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue").alias("revenue"))


def orphan_orders(silver_orders: DataFrame, users: DataFrame) -> DataFrame:
    """Silver orders whose buyer is null or unknown to the accounts table."""
    cols = ["order_id", "user_id", "amount", "status", "order_date"]
    # An anti join keeps rows whose key matches nothing; a null key matches nothing.
    return silver_orders.select(*cols).join(users.select("user_id"), "user_id", "left_anti") \
        .select(*cols)


def orphan_event_users(silver_events: DataFrame, users: DataFrame) -> DataFrame:
    """Event user ids with no account, with their event counts and time range."""
    per_user = (silver_events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen")))
    known = users.select(F.col("user_id").alias("_account"))
    orphans = per_user.join(known, per_user["user_id"].cast("bigint") == known["_account"],
                            "left_anti")
    return orphans.select("user_id", "events", "first_seen", "last_seen")


def user_activity_summary(silver_events: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Per user seen on the site: events by action, activity range and silver orders."""
    per_user = (silver_events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        *[c.alias(n) for n, c in count_by_value("action", ENGAGEMENT_ACTIONS).items()],
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen")))
    orders = (silver_orders.where(F.col("user_id").isNotNull() & F.col("order_id").isNotNull())
              .groupBy(F.col("user_id").alias("_buyer")).agg(F.count(F.lit(1)).alias("orders")))
    joined = per_user.join(orders, per_user["user_id"].cast("bigint") == orders["_buyer"], "left")
    return joined.select("user_id", "events", "views", "added_to_cart", "checkouts",
                         "first_seen", "last_seen",
                         F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"))


def orders_events_by_product(silver_orders: DataFrame, silver_events: DataFrame) -> DataFrame:
    """One row per product seen in orders or events, joining revenue with engagement.

    Both sides are summarised per product first; the null product is one value shared
    by both sides (null-safe equality).
    """
    orders = (silver_orders.groupBy(F.col("product_id").alias("_op")).agg(
        F.count("order_id").alias("orders"), F.sum("amount").alias("revenue")))
    events = (silver_events.groupBy(F.col("product_id").cast("bigint").alias("_ep"))
              .agg(*[c.alias(n) for n, c in count_by_value("action", ENGAGEMENT_ACTIONS).items()]))
    joined = orders.join(events, orders["_op"].eqNullSafe(events["_ep"]), "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        F.coalesce("_op", "_ep").alias("product_id"),
        F.coalesce(F.col("orders"), zero).alias("orders"),
        F.col("revenue"),
        *[F.coalesce(F.col(n), zero).alias(n) for n in ENGAGEMENT_ACTIONS.values()])


def normalized_email(email):
    """Email without surrounding spaces or tabs, lower-cased."""
    return F.lower(F.regexp_replace(email, _EDGE_BLANKS, ""))


def email_domain(address):
    """Text after the last '@' of a normalised address; null without '@' or after it."""
    domain = F.substring_index(address, "@", -1)
    return F.when(address.contains("@") & (domain != ""), domain)


def clean_users(bronze_users: DataFrame, at=None) -> DataFrame:
    """Bronze accounts -> silver accounts: one row per user_id (smallest copy kept), the
    email as stored plus its normalised form and domain, and the signup day."""
    from silverline.operators import deduplicate, stamp

    users = deduplicate(bronze_users.select("user_id", "email", "signup_date"), ["user_id"])
    address = normalized_email(F.col("email"))
    return stamp(users.select(
        "user_id", "email",
        F.when(address != "", address).alias("email_normalized"),
        email_domain(address).alias("email_domain"),
        "signup_date",
        F.col("signup_date").cast("date").alias("signup_day")), at=at)


def snapshot_changes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Accounts added, removed or changed between two snapshots of the accounts table.

    Values are compared exactly, and null equals null; accounts equal in both have no row.
    ``user_id`` must be unique in each snapshot.
    """
    was = older.select("user_id", F.struct("email", "signup_date").alias("old"))
    now = newer.select("user_id", F.struct("email", "signup_date").alias("new"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return was.join(now, "user_id", "full_outer").withColumn("change", change) \
        .where("change is not null").select(
            "user_id", "change", F.col("old.email").alias("old_email"), F.col("new.email").alias("new_email"),
            F.col("old.signup_date").alias("old_signup_date"),
            F.col("new.signup_date").alias("new_signup_date"))


def signups_by_email_domain(users: DataFrame) -> DataFrame:
    """Accounts per email domain; addresses compared without case or edge blanks."""
    address = normalized_email(F.col("email"))
    with_domain = users.select(address.alias("address"), email_domain(address).alias("domain"))
    return with_domain.groupBy("domain").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_distinct(F.when(F.col("address") != "", F.col("address"))).alias("distinct_addresses"))


def view_to_order_conversion(silver_events: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Per product: users who viewed it, and those of them who placed a completed order
    for it on or after the UTC day of their first view.

    Both sides are reduced to one row per (user, product) before the join: the first
    view day on the event side and the last completed order day on the order side.
    """
    keys = ["user_id", "product_id"]
    views = (silver_events.where((F.col("action") == "view_item") & F.col("user_id").isNotNull()
                                 & F.col("product_id").isNotNull() & F.col("timestamp").isNotNull())
             .groupBy(F.col("user_id").cast("bigint").alias("user_id"),
                      F.col("product_id").cast("bigint").alias("product_id"))
             .agg(F.min("event_date").alias("first_view_day")))
    bought = (silver_orders.where((F.col("status") == "completed") & F.col("user_id").isNotNull()
                                  & F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
              .groupBy(*keys).agg(F.max("order_date").alias("last_order_day")))
    joined = views.join(bought, keys, "left")
    converted = F.col("last_order_day") >= F.col("first_view_day")
    out = joined.groupBy("product_id").agg(F.count(F.lit(1)).alias("viewers"),
                                           F.count_if(converted).alias("converted"))
    return out.withColumn("conversion_rate", F.col("converted").cast("double") / F.col("viewers"))

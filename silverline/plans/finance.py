"""Finance: ledger actuals against the budgets typed into spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def reconcile_budgets(ledger: DataFrame, budget_lines: DataFrame) -> DataFrame:
    """Actuals, budget and variance (actual less budget) per period and account.

    Account codes are compared in upper case without surrounding white space. Amounts are
    in currency units. A side without rows for an account and period is null there, as is
    the variance; nulls among periods and accounts are a group of their own.
    ``unreadable_budgets`` counts budget lines whose amount isn't a number; they add nothing.
    """
    actuals = ledger.groupBy("period", "account").agg(
        (F.sum("amount_cents").cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias("actual"))
    amount = F.regexp_replace(F.btrim("budget", F.lit(" \t\r\n")), ",", "").try_cast("decimal(18,2)")
    budgets = budget_lines.select(
        F.col("period").alias("_period"),
        F.upper(F.btrim("account", F.lit(" \t\r\n"))).alias("_account"), amount.alias("amount")) \
        .groupBy("_period", "_account").agg(
            F.sum("amount").cast("decimal(20,2)").alias("budget"),
            F.count_if(F.col("amount").isNull()).alias("unreadable_budgets"))
    same = F.col("period").eqNullSafe(F.col("_period")) & F.col("account").eqNullSafe(F.col("_account"))
    return actuals.join(budgets, same, "full_outer").select(
        F.coalesce("period", "_period").alias("period"), F.coalesce("account", "_account").alias("account"),
        "actual", "budget", (F.col("actual") - F.col("budget")).cast("decimal(20,2)").alias("variance"),
        F.coalesce("unreadable_budgets", F.lit(0)).cast("bigint").alias("unreadable_budgets"))


def budget_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``reconcile_budgets`` over a folder's ``ledger_actuals`` and ``budget_lines``."""
    return reconcile_budgets(spark.read.parquet(f"{tables_dir}/ledger_actuals.parquet"),
                             spark.read.parquet(f"{tables_dir}/budget_lines.parquet"))

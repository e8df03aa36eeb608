"""Case-insensitive filters, joins, sorts and aggregations. Values always keep their original case."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.collation import (
    collate_binary,
    collate_columns,
    collate_case_insensitive,
)
from tallyhouse.operators.ordered import add_row_number
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.inputs import read_input
from tallyhouse.staging.accounts import get_latest_accounts
from tallyhouse.staging.billing import LINE_KEY, live_lines

CITIES = ("vélmonde", "großhallin", "тормелин")


def ci_filter(
    spark: SparkSession, data_dir: str, cities: Sequence[str] = CITIES
) -> DataFrame:
    """Return the CRM extract rows whose city matches one of `cities`, ignoring case."""
    extracts = read_input(spark, data_dir, "crm_accounts")
    return (
        extracts.where(collate_case_insensitive(F.col("city")).isin(*cities))
        .select("row_id", "account_id", "city")
        .distinct()
    )


def upper_filter(
    spark: SparkSession, data_dir: str, cities: Sequence[str] = CITIES
) -> DataFrame:
    """Match cities using both UPPER() and collation to show where they differ, such as on ß and SS."""
    city = F.col("city")
    return (
        read_input(spark, data_dir, "crm_accounts")
        .select(
            "row_id",
            "city",
            F.upper(city).isin(*[name.upper() for name in cities]).alias("by_upper"),
            collate_case_insensitive(city).isin(*cities).alias("by_collation"),
        )
        .where(F.col("by_upper") | F.col("by_collation"))
        .distinct()
    )


def ci_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join active invoice lines to every account whose email matches the payer's, ignoring case."""
    changes = read_input(spark, data_dir, "billing_changes")
    email_key = collate_case_insensitive(F.col("payer_email"))
    accounts = get_latest_accounts(
        read_input(spark, data_dir, "crm_accounts"), ["email"]
    )
    joined = skew_join(
        live_lines(changes, "payer_email").withColumn("address", email_key),
        accounts.select(
            "account_id",
            "email",
            collate_case_insensitive(F.col("email")).alias("address"),
        ),
        ["address"],
        "left",
        like=changes.select(email_key.alias("address")),
    )
    return joined.select(
        *LINE_KEY,
        F.col("account_id").alias("matched_account_id"),
        "payer_email",
        "email"
    )


def ci_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account a `position` in case-insensitive name order, with nulls first and ties broken by ID."""
    accounts = get_latest_accounts(
        read_input(spark, data_dir, "crm_accounts"), ["account_name"]
    ).drop("extracted_at")
    numbered = add_row_number(
        collate_columns(accounts, ["account_name"]),
        ["account_name", "account_id"],
        "position",
    )
    return numbered.withColumn("account_name", collate_binary(F.col("account_name")))


def ci_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the emails that would collide across accounts if email became a case-insensitive key."""
    return (
        get_latest_accounts(read_input(spark, data_dir, "crm_accounts"), ["email"])
        .where(F.isnotnull("email"))
        .groupBy("email")
        .agg(
            F.count("*").alias("accounts"),
            F.min("account_id").alias("first_account_id"),
        )
        .groupBy(collate_case_insensitive(F.col("email")).alias("address"))
        .agg(
            F.min("email").alias("email"),
            F.sum("accounts").alias("accounts"),
            F.count("*").alias("spellings"),
            F.min("first_account_id").alias("first_account_id"),
        )
        .where(F.col("accounts") > 1)
        .drop("address")
    )

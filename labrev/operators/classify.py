"""Business line and payment type of each order line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labrev.config import (
    INTERNATIONAL,
    LIST_BOT_ACCOUNT,
    LIST_FOC_USER,
    LIST_INTL_COUNTRY,
    LIST_NON_SERVICE_FACILITY,
    NON_SERVICE,
    SERVICE,
    SERVICE_FOC,
    BusinessRules,
)
from labrev.functions.text import contains_service

# Which list each column is looked up in, by the name of the resulting flag.
# Bookers come first, as the territory joins that follow shuffle by booker again.
_LOOKED_UP = {
    "created_by": {"_bot_account": LIST_BOT_ACCOUNT, "_foc_user": LIST_FOC_USER},
    "country": {"_intl_country": LIST_INTL_COUNTRY},
    "facility": {"_non_service_facility": LIST_NON_SERVICE_FACILITY},
}


def business_line() -> Column:
    """The business line from the list flags; rules are tried in order and the first true one wins.

    A null value satisfies no condition of its own rule, and a free-of-charge
    order by anyone not already taken by the bot or the listed free-of-charge
    users (a null creator included) is ``Service FOC``.
    """
    foc = F.col("payment_status") == "FOC"
    return (
        F.when(F.col("_intl_country"), INTERNATIONAL)
        .when(F.col("_non_service_facility"), NON_SERVICE)
        .when(F.col("_bot_account"), NON_SERVICE)
        .when(foc & F.col("_foc_user"), NON_SERVICE)
        .when(foc, SERVICE_FOC)
        .when(contains_service(F.col("sample_category")), SERVICE)
        .otherwise(NON_SERVICE)
    )


def payment_type() -> Column:
    """The payment type; each later true rule overrides the earlier ones.

    Written as a first-match chain in reverse rule order: Research (Other), then
    the FOC payment status, the FOC order type, Retail and MOU; no true rule gives
    the empty string.
    """
    order_type = F.col("order_type")
    return (
        F.when(order_type.contains("Research"), "Other")
        .when(F.col("payment_status") == "FOC", "FOC")
        .when(order_type == "FOC", "FOC")
        .when(order_type == "Retail", "B2C")
        .when(order_type == "MOU", "B2B")
        .otherwise("")
    )


def classify_business(dump: DataFrame, rules: BusinessRules) -> DataFrame:
    """Add ``business``; the rule lists are joined, so they may hold any number of values."""
    for column, lists in _LOOKED_UP.items():
        dump = rules.mark(dump, column, lists)
    flags = [flag for lists in _LOOKED_UP.values() for flag in lists]
    return dump.withColumn("business", business_line()).drop(*flags)


def classify_payment_type(dump: DataFrame) -> DataFrame:
    return dump.withColumn("payment_type", payment_type())

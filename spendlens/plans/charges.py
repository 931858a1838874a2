"""Payment-processor charge ledger: normalise an exported charge list, attach
processing fees and look charges up by billing e-mail or payment intent.

Amounts arrive in minor units and times as epoch seconds; the ledger shows
units, upper-case currencies, capitalised statuses and UTC times. Lookups
take the wanted e-mails or intents as a DataFrame (or a list), so looking up
many at once is one semi join rather than a loop of single queries.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.sources.catalog import Catalog

SUCCEEDED = "Succeeded"
NO_DESCRIPTION = "No description"
_EPOCH = "1970-01-01 00:00:00"


def capitalize(text: Column) -> Column:
    """First character upper-case, the rest lower-case."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substring(text, 2, 1 << 30)))


def epoch_to_utc(seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, F.lit(_EPOCH).cast("timestamp_ntz"))


def charge_ledger(charges: DataFrame, balance_transactions: DataFrame) -> DataFrame:
    """One normalised row per charge with its processing fee (null if none)."""
    fees = balance_transactions.select(
        F.col("id").alias("balance_transaction"),
        (F.col("fee") / F.lit(100)).cast("decimal(20,2)").alias("fee"),
        F.upper("currency").alias("fee_currency"))
    return (charges.join(fees, "balance_transaction", "left")
            .select(F.col("id").alias("charge_id"), "payment_intent",
                    capitalize(F.col("status")).alias("status"),
                    F.upper("currency").alias("currency"),
                    (F.col("amount") / F.lit(100)).cast("decimal(20,2)").alias("amount"),
                    "fee", "fee_currency", epoch_to_utc(F.col("created")).alias("created_at"),
                    F.coalesce(F.nullif("description", F.lit("")), F.lit(NO_DESCRIPTION)).alias("description"),
                    "email"))


def _keys(values: Iterable[str] | DataFrame, name: str) -> DataFrame | list[str]:
    if isinstance(values, DataFrame):
        return values.select(F.col(values.columns[0]).alias(name)).na.drop().distinct()
    return list(values)


def charges_by_email(ledger: DataFrame, emails: Iterable[str] | DataFrame) -> DataFrame:
    """Succeeded charges whose billing e-mail is one of ``emails`` (exact)."""
    keys = _keys(emails, "email")
    ok = ledger.filter(F.col("status") == SUCCEEDED)
    if isinstance(keys, DataFrame):
        return ok.join(keys, "email", "left_semi")
    return ok.filter(F.col("email").isin(keys))


def charge_by_payment_intent(ledger: DataFrame,
                             intents: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """The charge behind each wanted payment intent (default: every one).

    A succeeded charge comes before any other, then the latest, then the
    largest id; an intent that never succeeded keeps its row.
    """
    rows = ledger.filter(F.col("payment_intent").isNotNull())
    if intents is not None:
        keys = _keys(intents, "payment_intent")
        rows = (rows.join(keys, "payment_intent", "left_semi") if isinstance(keys, DataFrame)
                else rows.filter(F.col("payment_intent").isin(keys)))
    rank = F.struct(F.col("status") == SUCCEEDED, "created_at", "charge_id")
    best = F.max_by(F.struct(*ledger.columns), rank)
    return rows.groupBy("payment_intent").agg(best.alias("c")).select(
        "payment_intent", *(f"c.{c}" for c in ledger.columns if c != "payment_intent"))


def charge_ledger_lookup(spark: SparkSession, data_dir: str,
                         emails: Iterable[str] | None = None) -> DataFrame:
    """Succeeded charges billed to the given e-mails (default: those of every
    business user), with amount and fee."""
    cat = Catalog(spark, data_dir)
    wanted = cat.business_users.select("email") if emails is None else emails
    return charges_by_email(charge_ledger(cat.charges, cat.balance_transactions), wanted)


def payment_intent_lookup(spark: SparkSession, data_dir: str,
                          payment_intents: Iterable[str] | None = None) -> DataFrame:
    """Amount, fee and payer of the charge behind each payment intent."""
    cat = Catalog(spark, data_dir)
    return charge_by_payment_intent(charge_ledger(cat.charges, cat.balance_transactions),
                                    payment_intents)

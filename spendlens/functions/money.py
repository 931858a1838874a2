"""Currency conversion to US dollars.

The rate table holds units of a currency per US dollar; the dollar factor is
its reciprocal. A zero or missing rate, an unknown currency and a null
currency all use factor 1, and USD is always 1. The rate table is keyed by
currency code, so it is bounded by the number of currencies in the world and
is broadcast to every task: the conversion is a map-side lookup with no
shuffle of the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USD = "USD"
INR = "INR"


def fx_factors(fx_rates: DataFrame) -> DataFrame:
    """(currency, factor) with factor = 1 / units_per_usd and safe defaults."""
    rate = F.col("units_per_usd")
    factor = (F.when(F.col("currency") == F.lit(USD), F.lit(1.0))
              .when(rate.isNull() | (rate == 0), F.lit(1.0))
              .otherwise(F.lit(1.0) / rate))
    return fx_rates.select("currency", factor.alias("factor"))


def with_usd(df: DataFrame, fx_rates: DataFrame, currency_col: str = "currency_code",
             amount_col: str = "spend", factor_col: str = "factor",
             usd_col: str = "usd") -> DataFrame:
    """Append ``factor`` and ``usd = amount * factor`` (double) to ``df``.

    The join key is the row's currency as given; rows whose currency has no
    rate (or is null) get factor 1.
    """
    rates = F.broadcast(fx_factors(fx_rates)
                        .withColumnRenamed("currency", "__fx_currency")
                        .withColumnRenamed("factor", "__fx_factor"))
    joined = df.join(rates, F.col(currency_col) == F.col("__fx_currency"), "left")
    factor = F.coalesce(F.col("__fx_factor"), F.lit(1.0))
    return joined.select(*[F.col(c) for c in df.columns],
                         factor.alias(factor_col),
                         (F.col(amount_col).cast("double") * factor).alias(usd_col))


def truncate_to_long(amount: Column) -> Column:
    """Truncate toward zero, as integer conversion of a float does."""
    return amount.cast("bigint")

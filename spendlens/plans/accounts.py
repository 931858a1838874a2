"""Account dimensions: owners of business profiles, per-account attributes and
the account directory.

Ad accounts live in two stores (``legacy`` and ``global``) that overlap and
repeat. Every report that shows an account's name, manager, currency or
owner uses :func:`account_attributes`, which resolves them to exactly one row
per account with a fixed precedence, so all reports agree.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.json_fields import first_member_role, owner_user_id, OWNER_ROLE
from spendlens.functions.text import normalise_code
from spendlens.operators.ranking import keep_first
from spendlens.sources.catalog import Catalog

LEGACY = "legacy"
GLOBAL = "global"

def store_row_order() -> list[Column]:
    """Choice among repeated rows of one account in one store: largest
    manager id, then smallest name, then smallest currency (nulls last);
    the remaining columns only make the choice total."""
    return [
        F.col("app_business_manager_id").desc_nulls_last(),
        F.col("name").asc_nulls_last(),
        F.col("currency").asc_nulls_last(),
        F.col("business_manager_id").asc_nulls_last(),
        F.col("business_manager_name").asc_nulls_last(),
        F.col("app_business_id").asc_nulls_last(),
        F.col("created_at").asc_nulls_last(),
    ]

_ATTRS = ("name", "currency", "app_business_manager_id", "business_manager_id",
          "business_manager_name", "app_business_id")


def profile_owners(business_profiles: DataFrame) -> DataFrame:
    """(bid, role, buid) for profiles whose first listed user is the owner."""
    return (business_profiles
            .filter(first_member_role(F.col("business_user_ids")) == F.lit(OWNER_ROLE))
            .select(F.col("id").alias("bid"), F.lit(OWNER_ROLE).alias("role"),
                    owner_user_id(F.col("business_user_ids")).alias("buid")))


def profiles_with_owner(business_profiles: DataFrame) -> DataFrame:
    """Profile id, name, brand and owner user id (null when no first owner)."""
    return business_profiles.select(
        F.col("id").alias("profile_id"),
        F.col("name").alias("profile_name"),
        F.col("brand_name").alias("profile_brand"),
        owner_user_id(F.col("business_user_ids")).alias("profile_owner"))


def best_store_rows(ad_accounts: DataFrame) -> DataFrame:
    """One ad_accounts row per (account, store) by :func:`store_row_order`."""
    return keep_first(ad_accounts, ["ad_account_id", "source"], store_row_order())


def account_attributes(ad_accounts: DataFrame, business_profiles: DataFrame,
                       business_users: DataFrame,
                       currency_overrides: DataFrame | None = None) -> DataFrame:
    """One row of resolved attributes per ad account.

    Per store the best row is chosen; each attribute takes the legacy value
    when not null, else the global one. The owner (euid) is the first-listed
    owner of the global row's business profile, else the legacy row's
    business user; business and company names come from that legacy user,
    else from the profile. Currency codes are trimmed and upper-cased.

    ``currency_overrides`` (ad_account_id, currency), when given, replaces the
    resolved currency of the listed accounts (known wrong store values).
    """
    best = best_store_rows(ad_accounts.select("ad_account_id", "source", *_ATTRS,
                                              "created_at"))
    per_store = []
    for store, tag in ((LEGACY, "l_"), (GLOBAL, "g_")):
        per_store += [F.max(F.when(F.col("source") == store, F.col(a))).alias(tag + a)
                      for a in _ATTRS]
    wide = best.groupBy("ad_account_id").agg(*per_store)
    users = business_users.select(F.col("id").alias("user_id"),
                                  F.col("business_name").alias("user_business_name"),
                                  F.col("company_name").alias("user_company_name"))
    joined = (wide
              .join(profiles_with_owner(business_profiles),
                    F.col("g_app_business_id") == F.col("profile_id"), "left")
              .join(users, F.col("l_app_business_id") == F.col("user_id"), "left"))

    def pick(a: str) -> Column:
        return F.coalesce(F.col("l_" + a), F.col("g_" + a))

    currency = normalise_code(pick("currency"))
    if currency_overrides is not None:
        fixes = currency_overrides.select(
            "ad_account_id", normalise_code(F.col("currency")).alias("override_currency"))
        joined = joined.join(fixes, "ad_account_id", "left")
        currency = F.coalesce(F.col("override_currency"), currency)
    return joined.select(
        "ad_account_id",
        F.coalesce(F.col("profile_owner"), F.col("l_app_business_id")).alias("euid"),
        F.coalesce(F.col("user_business_name"), F.col("profile_name")).alias("business_name"),
        F.coalesce(F.col("user_company_name"), F.col("profile_brand")).alias("company_name"),
        pick("name").alias("ad_account_name"),
        pick("business_manager_name").alias("business_manager_name"),
        pick("business_manager_id").alias("business_manager_id"),
        currency.alias("currency_code"),
        F.col("g_app_business_id").alias("global_profile_id"),
    )


DIRECTORY_COLUMNS = ("euid", "ad_account_id", "ad_account_name", "business_manager_name",
                     "business_manager_id", "business_name", "company_name", "currency",
                     "ad_account_created_at")


def build_account_directory(ad_accounts: DataFrame, business_profiles: DataFrame,
                            business_users: DataFrame,
                            ids: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Every account row of both stores with manager, business and owner.

    Legacy rows are listed once per distinct attribute combination, with the
    business user's names; global rows are listed as stored, with the
    profile's owner and names. An account in both stores appears in both.
    ``ids`` (a list or a one-column DataFrame of account ids) restricts the
    listing.
    """
    users = business_users.select(F.col("id").alias("user_id"),
                                  F.col("business_name").alias("user_business_name"),
                                  F.col("company_name").alias("user_company_name"))
    legacy = (ad_accounts.filter(F.col("source") == LEGACY)
              .join(users, F.col("app_business_id") == F.col("user_id"), "left")
              .select(F.col("app_business_id").alias("euid"), "ad_account_id",
                      F.col("name").alias("ad_account_name"), "business_manager_name",
                      "business_manager_id",
                      F.col("user_business_name").alias("business_name"),
                      F.col("user_company_name").alias("company_name"), "currency",
                      F.col("created_at").alias("ad_account_created_at"))
              .distinct())
    glob = (ad_accounts.filter(F.col("source") == GLOBAL)
            .join(profiles_with_owner(business_profiles),
                  F.col("app_business_id") == F.col("profile_id"), "left")
            .select(F.col("profile_owner").alias("euid"), "ad_account_id",
                    F.col("name").alias("ad_account_name"), "business_manager_name",
                    "business_manager_id", F.col("profile_name").alias("business_name"),
                    F.col("profile_brand").alias("company_name"), "currency",
                    F.col("created_at").alias("ad_account_created_at")))
    directory = legacy.unionByName(glob)
    if ids is None:
        return directory
    return restrict_to_ids(directory, ids)


def restrict_to_ids(df: DataFrame, ids: Iterable[str] | DataFrame,
                    col: str = "ad_account_id") -> DataFrame:
    """Rows of ``df`` whose ``col`` is in ``ids`` (a list or a DataFrame)."""
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(ids.columns[0]).alias(col)).filter(F.col(col).isNotNull())
        return df.join(keys.distinct(), col, "left_semi")
    return df.filter(F.col(col).isin(list(ids)))


# --- jobs over a table folder ------------------------------------------------

def business_owner_lookup(spark, data_dir: str) -> DataFrame:
    """Owner user of each business profile whose first listed user owns it."""
    return profile_owners(Catalog(spark, data_dir).business_profiles)


def account_directory(spark, data_dir: str, ids: Iterable[str] | None = None) -> DataFrame:
    """Directory of all ad accounts of both stores, optionally only ``ids``."""
    cat = Catalog(spark, data_dir)
    return build_account_directory(cat.ad_accounts, cat.business_profiles,
                                   cat.business_users, ids)

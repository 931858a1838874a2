"""Incremental upkeep of the stored spend fact.

Each run takes the spend rows synced after the last committed run, reduces
them to the largest spend per (account, day), gives these pairs their current
attributes and adds them to the stored fact:

* a pair's spend is the largest that any run stored (a late row can raise it,
  never lower it, and re-applying rows already applied changes nothing);
* its attributes are those of the newest run that touched it.

A run writes only the pairs it touched, however large the months are that they
belong to. A month that has been added to ``MOST_PARTS`` times is folded: the next
run that touches it writes it whole, one row for each pair. Readers thus merge a
few folders for each recent month and read most months as they are.

Days after the report date are stored like any other and only left out when the
fact is read for a date, so a later date finds them.

The commit record of a run names the folders of every month and the highest
``synced_at`` it covered (see :mod:`spendlens.sources.versions`). A run that stops at
any point before its commit is therefore invisible and simply redone by the next
run; a committed run is never re-applied, and a rerun that finds no newer rows
writes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.clock import AsOf
from spendlens.plans.accounts import account_attributes
from spendlens.plans.spend import ACCOUNT_ID_PATTERN, FACT_COLUMNS, merge_daily_spend
from spendlens.session import work_folder
from spendlens.sources.catalog import Catalog
from spendlens.sources.schemas import SPEND_FACT
from spendlens.sources.versions import VersionedTable

MOST_PARTS = 8
MONTH = "month"
_ATTRS = [c for c in FACT_COLUMNS if c not in ("ad_account_id", "dt", "spend")]
_NEW = "~"  # sorts after the name of any stored part


def _ntz(value: _dt.datetime):
    """A zone-less timestamp literal (independent of the session time zone)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def one_row_per_pair(rows: DataFrame) -> DataFrame:
    """The largest spend and the newest attributes of every account and day."""
    return (rows.groupBy("ad_account_id", "dt", MONTH)
            .agg(F.max("spend").alias("spend"), F.max_by(F.struct(*_ATTRS), "part").alias("a"))
            .select("ad_account_id", "dt", "spend", "a.*", MONTH))


class IncrementalSpendFact:
    """The spend fact kept under ``root``, a versioned table by month."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root, SPEND_FACT, MONTH)

    def last_commit(self) -> _dt.datetime | None:
        """Highest ``synced_at`` covered by a committed run."""
        note = self.table.last().note
        return _dt.datetime.fromisoformat(note) if note else None

    def read(self, as_of=None) -> DataFrame:
        """The fact as of a date: its days before that date. Later months and
        folders that newer ones replaced are not opened."""
        today = AsOf.of(as_of).today
        months = {m: parts for m, parts in self.table.last().folders.items() if m <= f"{today:%Y-%m}"}
        whole = self.table.read({m: parts for m, parts in months.items() if len(parts) == 1})
        added_to = self.table.read({m: parts for m, parts in months.items() if len(parts) > 1})
        rows = whole.select(*FACT_COLUMNS).union(one_row_per_pair(added_to).select(*FACT_COLUMNS))
        return rows.filter(F.col("dt") < F.lit(today))

    def run(self, spend_daily: DataFrame, ad_accounts: DataFrame, business_profiles: DataFrame,
            business_users: DataFrame, upto: _dt.datetime | None = None,
            commit: bool = True) -> dict:
        """Apply the rows synced after the last commit (up to ``upto``)."""
        before, since = self.table.last(), self.last_commit()
        rows = spend_daily
        if since is not None:
            rows = rows.filter(F.col("synced_at") > _ntz(since))
        if upto is not None:
            rows = rows.filter(F.col("synced_at") <= _ntz(upto))
        month = F.date_format("date_start", "yyyy-MM")
        covered, months = rows.agg(F.max("synced_at"), F.collect_set(month)).first()
        if covered is None:
            return {"run": None, "synced_through": since}
        valid = F.coalesce(F.col("ad_account_id").rlike(ACCOUNT_ID_PATTERN), F.lit(False))
        attrs = account_attributes(ad_accounts, business_profiles, business_users)
        merged = (merge_daily_spend(rows.filter(valid)).join(attrs, "ad_account_id", "left")
                  .select(*FACT_COLUMNS, F.date_format("dt", "yyyy-MM").alias(MONTH)))
        full = {m: before.folders[m] for m in months if len(before.folders.get(m, ())) >= MOST_PARTS}
        if full:
            merged = one_row_per_pair(merged.withColumn("part", F.lit(_NEW))
                                      .unionByName(self.table.read(full)))
        part, written = self.table.write(merged.hint("rebalance", MONTH))
        if not commit:
            return {"run": None, "synced_through": covered}
        after = self.table.commit(before, part, written, full, covered.isoformat())
        return {"run": after.number, "synced_through": covered}


def run_from_folder(spark: SparkSession, data_dir: str, root: str,
                    upto: _dt.datetime | None = None) -> dict:
    cat = Catalog(spark, data_dir)
    fact = IncrementalSpendFact(spark, root)
    return fact.run(cat.spend_daily, cat.ad_accounts, cat.business_profiles,
                    cat.business_users, upto)


def spend_fact_incremental_merge(spark: SparkSession, data_dir: str, runs: int = 3,
                                 as_of=None, root: str | None = None) -> DataFrame:
    """Keep the fact current over ``runs`` successive syncs of ``data_dir``'s
    spend feed (split evenly over its sync times), then one more run that
    finds nothing new; returns the stored fact."""
    base = root or work_folder(spark, "spend_fact_incremental")
    bounds = Catalog(spark, data_dir).spend_daily.agg(
        F.min("synced_at").alias("lo"), F.max("synced_at").alias("hi")).first()
    if bounds["lo"] is not None:
        step = (bounds["hi"] - bounds["lo"]) / runs
        for i in range(1, runs):
            run_from_folder(spark, data_dir, base, upto=bounds["lo"] + step * i)
        run_from_folder(spark, data_dir, base)
        run_from_folder(spark, data_dir, base)
    return IncrementalSpendFact(spark, base).read(as_of)

"""URL filter: host and path rules, and a character language model for the rest.

URLs that the rules accept and URLs that they reject each train a smoothed
Markov model of variable order over characters. A URL without a rule is judged
by the difference of its log-likelihoods under the two models, divided by its
length, against a threshold calibrated on the URLs with rules.

URLs are spelt in a small alphabet before modelling, so there are at most
``len(ALPHABET) ** (ORDER + 1)`` character runs to hold however many URLs are
read, and the model can be sent to every task. Everything is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.common import stored

RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
ORDER = 3  # characters looked back at most
SMOOTHING = 4.0  # weight of the shorter context, in observations
START = "^"
ALPHABET = START + "abcdefghijklmnopqrstuvwxyz0./-_%$*"  # 0: any digit, $: end, *: all others


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host between ``://`` and the next ``/``, ``?``, ``#`` or end, with A-Z
    lower-cased, and the path up to ``?``, ``#`` or end. Both are empty for a
    null URL and for one without ``://``."""
    parts = "://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null without one."""
    name = verdict = F.lit(None).cast("string")
    for rule_host, rule_path, decision in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        name = F.when(fits, F.lit(rule_host + rule_path)).otherwise(name)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return name, verdict


def _runs(rows: DataFrame) -> DataFrame:
    """One row for each character of a URL and its end, with the ``ORDER``
    characters before it."""
    spelt = F.regexp_replace(F.regexp_replace(F.lower(F.concat("host", "path")), "[0-9]", "0"),
                             "[^a-z0./_%-]", "*")
    return (rows.withColumn("spelt", F.concat(F.lit(START * ORDER), spelt, F.lit("$")))
            .withColumn("at", F.explode(F.sequence(F.lit(1), F.length("spelt") - ORDER)))
            .withColumn("run", F.expr(f"substring(spelt, at, {ORDER + 1})")).drop("spelt", "at"))


def character_model(rows: DataFrame) -> DataFrame:
    """``run`` and ``gain``: for every run of up to ``ORDER`` + 1 characters seen
    in URLs with rules, the log-likelihood of its last character in accepted
    URLs less that in rejected ones, given the characters before it."""
    accepted, rejected = (F.sum((F.col("verdict") == v).cast("long")) for v in ("allow", "block"))
    longest = stored(_runs(rows.filter("verdict is not null")).groupBy("run").agg(
        accepted.alias("a"), rejected.alias("b")), "character_runs")
    known, model = None, None
    for size in range(1, ORDER + 2):
        counts = longest.groupBy(F.expr(f"right(run, {size})").alias("run")).agg(
            F.sum("a").alias("a"), F.sum("b").alias("b"))
        before = F.expr(f"left(run, {size - 1})").alias("before")
        totals = counts.groupBy(before).agg(F.sum("a").alias("all_a"), F.sum("b").alias("all_b"))
        counts = counts.withColumn("before", before).join(totals, "before")
        if known is None:
            counts = counts.withColumns({"below_a": F.lit(1 / len(ALPHABET)),
                                         "below_b": F.lit(1 / len(ALPHABET))})
        else:
            below = known.select(F.col("run").alias("shorter"), F.col("p_a").alias("below_a"),
                                 F.col("p_b").alias("below_b"))
            counts = counts.withColumn("shorter", F.expr(f"right(run, {size - 1})")).join(below, "shorter")
        known = counts.select("run", *(
            ((F.col(x) + SMOOTHING * F.col(f"below_{x}")) / (F.col(f"all_{x}") + SMOOTHING)).alias(f"p_{x}")
            for x in "ab"))
        known = stored(known, "character_probabilities")
        model = known if model is None else model.union(known)
    return model.select("run", F.log(F.col("p_a") / F.col("p_b")).alias("gain"))


def _mean_gain(rows: DataFrame, model: DataFrame) -> DataFrame:
    """``gain`` per URL: the mean over its characters, each judged in the longest
    context that the model knows."""
    runs = _runs(rows)
    for size in range(1, ORDER + 2):
        part = model.filter(F.length("run") == size).select(
            F.col("run").alias(f"run{size}"), F.col("gain").alias(f"gain{size}"))
        runs = runs.join(F.broadcast(part), F.expr(f"right(run, {size})") == F.col(f"run{size}"), "left")
    gain = F.coalesce(*(F.col(f"gain{size}") for size in range(ORDER + 1, 0, -1)), F.lit(0.0))
    return runs.groupBy("row", "page_id", "host", "path", "rule", "verdict").agg(F.avg(gain).alias("gain"))


def filter_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (null without one), ``verdict``
    (``allow`` or ``block``) and ``gain``, the model's score of the URL.

    The threshold lies halfway between the mean scores of accepted and of
    rejected URLs with rules; it is 0 while either kind is missing. An empty
    URL is judged like any other without a rule.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"),
                        F.monotonically_increasing_id().alias("row"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumns({"rule": rule, "verdict": verdict})
    scored = stored(_mean_gain(rows, character_model(rows)), "scored_urls")
    means = {r["verdict"]: r["gain"] for r in scored.filter("verdict is not null")
             .groupBy("verdict").agg(F.avg("gain").alias("gain")).collect()}
    threshold = sum(means.values()) / 2 if len(means) == 2 else 0.0
    judged = F.when(F.col("gain") >= threshold, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule",
                         F.coalesce("verdict", judged).alias("verdict"), "gain")


def filtered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_urls(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"))

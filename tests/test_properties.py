"""Column functions against plain-Python versions over many generated inputs
(one Spark job per check)."""

import datetime as dt
import random
from urllib.parse import urlsplit

from pyspark.sql import functions as F

from spendlens.functions import buckets, text
from spendlens.operators import matrix


def _urls(n, seed=11):
    rng = random.Random(seed)
    hosts = ["a.example", "B.Example", "x-y.test", "10.0.0.1", "h"]
    out = []
    for _ in range(n):
        u = ""
        if rng.random() < 0.7:
            u += rng.choice(["http:", "https:", "HTTPS:", "ftp:", "svn+ssh:", "a1.b-c:"])
        if rng.random() < 0.8:
            u += "//"
        if rng.random() < 0.2:
            u += rng.choice(["user@", "u:p@"])
        u += rng.choice(hosts)
        if rng.random() < 0.3:
            u += f":{rng.randrange(1, 65535)}"
        u += rng.choice(["", "/", "/p/q", "?x=1", "#f", "/p?x=//y", "//double"])
        out.append(u)
    return out


def test_netloc_matches_urlsplit(spark):
    urls = _urls(2000)
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r.d for r in df.select(text.netloc(F.col("u")).alias("d")).collect()]
    assert got == [urlsplit(u).netloc for u in urls]


def test_bucket_starts_and_labels_match_python(spark):
    rng = random.Random(5)
    days = [dt.date(2023, 12, 25) + dt.timedelta(days=rng.randrange(0, 800)) for _ in range(1500)]
    days += [dt.date(2024, 12, 30), dt.date(2025, 12, 29), dt.date(2026, 1, 4), dt.date(2024, 2, 29)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    cols = []
    for g in buckets.GRAINS:
        start = buckets.bucket_start(F.col("d"), g)
        cols += [start.alias(f"{g}_s"), buckets.bucket_label(start, g).alias(f"{g}_l")]
    rows = df.select(*cols).collect()
    for d, r in zip(days, rows):
        for g in buckets.GRAINS:
            want = matrix.bucket_starts(d, d, g)[0]
            assert r[f"{g}_s"] == want, (d, g)
            assert r[f"{g}_l"] == matrix.label(want, g), (d, g)


def test_remove_phrases_matches_sequential_replace(spark):
    phrases = ["manager Ad Account", "manager ad account", "a.b"]
    rng = random.Random(3)
    pieces = ["manager ", "Ad Account", "ad account", "x", " ", "a.b", "aXb", "manager Ad Account"]
    names = ["".join(rng.choice(pieces) for _ in range(rng.randrange(0, 6))) for _ in range(800)]
    names.append(None)
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.c for r in df.select(text.remove_phrases(F.col("n"), phrases).alias("c")).collect()]

    def python(n):
        if n is None:
            return None
        for p in phrases:
            n = n.replace(p, "")
        return n

    assert got == [python(n) for n in names]

import random
import re

from spendlens.llm.url_filter import RULES, filter_urls, filtered_pages


def parse(url):
    """Host and path by plain string search."""
    if url is None or "://" not in url:
        return "", ""
    rest = re.split(r"[?#]", url.split("://", 1)[1], maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def rule_of(host, path):
    fits = [(len(h + p), h + p, v) for h, p, v in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[1:] if fits else (None, None)


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, row string")


def check(rows, urls):
    assert sorted(r.page_id for r in rows) == sorted(urls)
    for r in rows:
        host, path = parse(urls[r.page_id])
        rule, verdict = rule_of(host, path)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_whole_table(spark, sf_dir):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf_dir}/pages.parquet").collect()}
    check(filtered_pages(spark, sf_dir).collect(), urls)


def test_odd_urls(spark):
    urls = [None, "", "no scheme.net/en/", "http://", "http://NET", "http://net/", "x://İ.ÀB.org/fr/é?/#",
            "http://a.example.net/en/x://org/fr/", "http://xexample.net/en/", "http://org#/fr/", "a://b.com\n/de/",
            "http://example.com/" + "long/" * 5000, "http://example.com/de/", "http://example.com/de/"]
    check(filter_urls(pages(spark, urls)).collect(), dict(enumerate(urls)))
    assert filter_urls(pages(spark, ["a"]).limit(0)).collect() == []


def test_the_model_tells_new_urls_apart(spark):
    # Made up: accepted sites talk of gardens, rejected ones of wagers.
    rng = random.Random(4)
    good, bad = ["garden", "rose", "bloom", "seed"], ["casino", "wager", "jackpot", "bet"]

    def url(host, words):
        return f"http://{host}/" + "-".join(rng.choices(words, k=4))

    urls = [url("a.example.net/en", good) for _ in range(60)] + [url("b.net", bad) for _ in range(60)]
    urls += [url("new.com", good) for _ in range(20)] + [url("new.com", bad) for _ in range(20)]
    rows = {r.page_id: r for r in filter_urls(pages(spark, urls)).collect()}
    assert all(rows[i].verdict == ("allow" if i < 140 else "block") and rows[i].rule is None
               for i in range(120, 160))

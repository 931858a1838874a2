"""Edge cases on tiny tables built in the tests (ids and amounts are made up)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendlens.functions import buckets, codes, json_fields, text
from spendlens.functions.clock import AsOf, frame_bounds
from spendlens.plans import creative, ledger, listed, portfolio, spend, status
from spendlens.sources import schemas

D = dt.date
TS = dt.datetime


def frame(spark, schema, rows):
    """DataFrame with the table's declared schema; rows give only some columns."""
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def test_same_day_in_both_stores_takes_the_larger(spark):
    rows = frame(spark, schemas.SPEND_DAILY, [
        {"ad_account_id": "act_1", "source": "legacy", "date_start": TS(2025, 1, 5),
         "spend": Decimal("10.00")},
        {"ad_account_id": "act_1", "source": "global", "date_start": TS(2025, 1, 5, 7, 30),
         "spend": Decimal("12.00")},
        {"ad_account_id": "act_1", "source": "global", "date_start": TS(2025, 1, 5),
         "spend": None},
        {"ad_account_id": "act_2", "source": "legacy", "date_start": TS(2025, 1, 5),
         "spend": None},
    ])
    got = spend.merge_daily_spend(rows).collect()
    assert len(got) == 1
    assert got[0].spend == Decimal("12.00") and got[0].n_sources == 2 and got[0].dt == D(2025, 1, 5)


def test_fact_rejects_malformed_ids_and_drops_today(spark):
    sd = frame(spark, schemas.SPEND_DAILY, [
        {"ad_account_id": "act_1", "source": "legacy", "date_start": TS(2025, 6, 19),
         "spend": Decimal("1.00")},
        {"ad_account_id": "act_1", "source": "legacy", "date_start": TS(2025, 6, 20),
         "spend": Decimal("9.00")},
        {"ad_account_id": "ACT-7", "source": "legacy", "date_start": TS(2025, 6, 19),
         "spend": Decimal("5.00")},
    ])

    def empty(schema):
        return frame(spark, schema, [])

    built = spend.build_spend_fact(sd, empty(schemas.AD_ACCOUNTS),
                                   empty(schemas.BUSINESS_PROFILES),
                                   empty(schemas.BUSINESS_USERS), "2025-06-20")
    rows = built.fact.collect()
    assert [(r.ad_account_id, r.dt) for r in rows] == [("act_1", D(2025, 6, 19))]
    assert rows[0].euid is None and rows[0].currency_code is None
    assert built.rejected.count() == 1


def test_dedupe_fanout_is_deterministic(spark):
    merged = spark.createDataFrame([("act_1", D(2025, 1, 1), Decimal("3.00"))],
                                   "ad_account_id string, dt date, spend decimal(18,2)")
    accounts = frame(spark, schemas.AD_ACCOUNTS, [
        {"ad_account_id": "act_1", "source": "global", "name": "A", "currency": "USD",
         "app_business_manager_id": 9},
        {"ad_account_id": "act_1", "source": "legacy", "name": "Z", "currency": "INR",
         "app_business_manager_id": None},
        {"ad_account_id": "act_1", "source": "legacy", "name": "B", "currency": "inr",
         "app_business_manager_id": 5},
        {"ad_account_id": "act_1", "source": "legacy", "name": "A", "currency": "inr",
         "app_business_manager_id": 5},
    ])
    for _ in range(2):
        got = spend.dedupe_candidates(merged, accounts.orderBy(F.rand())).collect()
        assert [(r.name, r.currency, r.app_business_manager_id) for r in got] == [("A", "inr", 5)]


def test_unknown_or_zero_rate_uses_factor_one(spark):
    rates = frame(spark, schemas.FX_RATES, [
        {"currency": "INR", "units_per_usd": 80.0}, {"currency": "KES", "units_per_usd": 0.0},
        {"currency": "USD", "units_per_usd": 2.0}])
    fact = spark.createDataFrame(
        [("a", "INR", Decimal("80.00")), ("b", "KES", Decimal("5.00")),
         ("c", "XXX", Decimal("7.00")), ("d", None, Decimal("3.00")), ("e", "USD", Decimal("4.00"))],
        "ad_account_id string, currency_code string, spend decimal(18,2)")
    got = {r.ad_account_id: r.usd for r in spend.usd_fact(fact, rates).collect()}
    assert got == {"a": 1.0, "b": 5.0, "c": 7.0, "d": 3.0, "e": 4.0}


def _log(spark, events):
    return frame(spark, schemas.ACCOUNT_STATUS_LOG, [
        {"id": i, "ad_account_id": a, "account_status": s, "disable_reason": r, "created_at": t}
        for i, a, s, r, t in events])


def test_transitions(spark):
    t1, t2 = TS(2025, 3, 1, 10), TS(2025, 3, 2, 20)
    log = _log(spark, [
        (1, "first_active", 1, 0, t1),
        (2, "re", 2, 3, t1), (3, "re", 1, 0, t2),
        (4, "dis", 1, 0, t1), (5, "dis", 2, 16, t2),
        (6, "twice", 2, 1, t1), (7, "twice", 2, 2, t2),
        (9, "tie", 1, 0, t2), (8, "tie", 2, 4, t2),
    ])
    attrs = spark.createDataFrame([], "ad_account_id string, euid bigint, ad_account_name string,"
                                      " currency_code string")
    got = {r.ad_account_id: r for r in status.build_transitions(log, attrs).collect()}
    assert "first_active" not in got
    assert got["re"].flag == "Reactivated"
    assert got["re"].disable_date == t1 + dt.timedelta(minutes=330)
    assert got["re"].reactivation_date == t2 + dt.timedelta(minutes=330)
    assert got["re"].disable_reason == "NONE"
    assert got["dis"].flag == "Disabled" and got["dis"].disable_reason is None
    assert got["dis"].disable_date.date() == D(2025, 3, 3)
    assert got["twice"].flag == "Disabled" and got["twice"].disable_reason == "ADS_IP_REVIEW"
    assert got["tie"].flag == "Reactivated"


def test_reason_labels_cover_known_codes_only(spark):
    df = spark.createDataFrame([(c,) for c in (-1, 0, 15, 16, None)], "c int")
    got = [r.l for r in df.select(codes.disable_reason_label(F.col("c")).alias("l")).collect()]
    assert got == [None, "NONE", "COMPROMISED_AD_ACCOUNT", None, None]


def test_week_label_uses_calendar_year(spark):
    df = spark.createDataFrame([(D(2024, 12, 30),), (D(2024, 1, 1),), (D(2025, 1, 1),)], "d date")
    start = buckets.bucket_start(F.col("d"), "Week")
    rows = df.select(start.alias("s"), buckets.bucket_label(start, "Week").alias("l")).collect()
    assert [(r.s, r.l) for r in rows] == [(D(2024, 12, 30), "2024 - week 1"),
                                         (D(2024, 1, 1), "2024 - week 1"),
                                         (D(2024, 12, 30), "2024 - week 1")]
    labels = df.select(*[buckets.bucket_label(F.col("d"), g).alias(g) for g in buckets.GRAINS])
    first = labels.first()
    assert (first.Year, first.Quarter, first.Month, first.Date) == \
        ("2024", "2024Q4", "Dec-24", "2024-12-30")


def test_last_month_in_january():
    a = AsOf.of("2024-01-15")
    assert (a.last_month_start, a.last_month_end) == (D(2023, 12, 1), D(2023, 12, 31))
    assert frame_bounds("current_month", "2024-01-15") == (D(2024, 1, 1), D(2024, 1, 14))
    assert frame_bounds("last_7_days", "2024-01-15") == (D(2024, 1, 8), D(2024, 1, 14))


def test_zero_base_change_is_zero_and_nulls_go_to_other_book(spark):
    fact = spark.createDataFrame(
        [("a", D(2025, 6, 19), Decimal("5.00"), None), ("b", D(2025, 6, 19), Decimal("3.00"), "INR")],
        "ad_account_id string, dt date, spend decimal(18,2), currency_code string")
    inr = {r.metric: r.value for r in portfolio.inr_overview(fact, "2025-06-20").collect()}
    assert inr["yesterday"] == 3.0 and inr["change_day"] == 0.0 and inr["total"] == 3.0
    fu = fact.withColumn("usd", F.col("spend").cast("double"))
    other = {r.name: r.value for r in portfolio.foreign_overview(fu, "2025-06-20").collect()}
    assert other["yesterday"] == 5.0


def test_feedback_parts(spark):
    df = spark.createDataFrame([('{"global": "{KEY= text}"}',), ('{"global": "{KEY}"}',),
                                ("not json",), ("{}",), (None,)], "f string")
    t, d = json_fields.feedback_parts(json_fields.review_global_text(F.col("f")))
    got = [(r.t, r.d) for r in df.select(t.alias("t"), d.alias("d")).collect()]
    assert got == [("KEY", "text"), ("KEY", ""), (None, None), (None, None), (None, None)]


def test_landing_link_fallbacks(spark):
    story_photo = '{"photo_data": {"link": "https://p.example/x"}}'
    cta_wins = ('{"link_data": {"link": "https://l.example", "call_to_action": '
                '{"value": {"link": "https://c.example"}}}, "photo_data": {"link": "https://p"}}')
    empty_links = '{"video_data": {"link": ""}, "link_data": {"link": ""}}'
    feed = '{"link_urls": [{"website_url": "https://feed.example/a"}, {"website_url": "https://b"}]}'
    df = spark.createDataFrame([(story_photo, None), (cta_wins, None), (empty_links, feed),
                                ('{"video_data": {"link": "https://trunc', feed),
                                ("not json", None), (None, None)], "s string, a string")
    got = [r.l for r in df.select(json_fields.landing_link(F.col("s"), F.col("a")).alias("l"))
           .collect()]
    assert got == ["https://p.example/x", "https://c.example", "https://feed.example/a",
                   "https://feed.example/a", None, None]


def test_netloc_forms(spark):
    urls = ["http://h:80/x", "h/x", "https://a@b/c", "HTTPS://Up.Example?q=1", "//x.y/z",
            "http://sp ace.example/p", "mailto:x@y", ""]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r.d for r in df.select(text.netloc(F.col("u")).alias("d")).collect()]
    assert got == ["h:80", "", "a@b", "Up.Example", "x.y", "sp ace.example", "", ""]


def test_owner_is_first_member_only(spark):
    df = spark.createDataFrame([
        ('[{"role": "owner", "business_user_id": 5}]',),
        ('[{"business_user_id": "6", "role": "owner"}]',),
        ('[{"role": "admin", "business_user_id": 1}, {"role": "owner", "business_user_id": 2}]',),
        ('[{"role": "Owner", "business_user_id": 3}]',),
        ('[{"role": "owner", "business_user_id": "x1"}]',),
        ('{"role": "owner", "business_user_id": 4}',),
        ("[]",), ('[{"role": "owner", "business_user_id": 7}, {"ro',), (None,)], "j string")
    got = [r.o for r in df.select(json_fields.owner_user_id(F.col("j")).alias("o")).collect()]
    assert got == [5, 6, None, None, None, None, None, None, None]


def test_listed_id_without_data(spark):
    ids = spark.createDataFrame([("act_9",), ("act_9",), (None,)], "id string")
    fu = spark.createDataFrame([], "ad_account_id string, dt date, spend decimal(18,2), usd double,"
                                   " ad_account_name string, business_manager_id string")
    tr = spark.createDataFrame([], "ad_account_id string, flag string")
    got = listed.listed_stats(ids, fu, tr, frame(spark, schemas.AD_CREATIVES, []),
                              frame(spark, schemas.AD_OBJECTS, []), "2025-06-20").collect()
    assert len(got) == 1
    r = got[0]
    assert (r.d7, r.d30, r.qtd, r.account_status, r.active_status, r.domains, r.ad_account_name) \
        == (0.0, 0.0, 0.0, "Active", "Inactive", "", "")


def test_staff_and_unknown_users_are_not_counted(spark):
    # e-mail addresses are made up for the test
    subs = frame(spark, schemas.SUBSCRIPTIONS, [
        {"id": 1, "business_user_id": 10}, {"id": 2, "business_user_id": 11},
        {"id": 3, "business_user_id": 12}, {"id": 4, "business_user_id": 13,
                                           "canceled_at": TS(2025, 1, 1)},
        {"id": 5, "business_user_id": 10, "canceled_at": TS(2025, 1, 1)}])
    users = frame(spark, schemas.BUSINESS_USERS, [
        {"id": 10, "email": "a@corp.example"}, {"id": 11, "email": "b@in-house.test"},
        {"id": 12, "email": None}, {"id": 13, "email": "c@corp.example"}])
    got = {r.status: r.users for r in ledger.subscriber_counts(subs, users).collect()}
    assert got == {"Active": 1, "Cancelled": 2}


def test_domains_are_sorted_binary_and_case_sensitive(spark):
    creatives = frame(spark, schemas.AD_CREATIVES, [
        {"adcreative_id": "1", "ad_account_id": "act_1",
         "object_story_spec": '{"link_data": {"link": "https://b.example/x"}}'},
        {"adcreative_id": "2", "ad_account_id": "act_1",
         "object_story_spec": '{"link_data": {"link": "https://B.example/y"}}'},
        {"adcreative_id": "3", "ad_account_id": "act_1",
         "object_story_spec": '{"link_data": {"link": "https://a.example"}}'},
        {"adcreative_id": "3", "ad_account_id": "act_1",
         "object_story_spec": '{"link_data": {"link": "https://a.example"}}'},
        {"adcreative_id": "4", "ad_account_id": "act_2", "object_story_spec": "not json"}])
    got = {r.ad_account_id: (r.unique_domains, r.n_domains)
           for r in creative.account_domains(creatives).collect()}
    assert got == {"act_1": ("B.example, a.example, b.example", 3), "act_2": ("", 0)}


def test_period_summary_keeps_accounts_with_missing_attributes(spark):
    # made-up accounts: one fully described, one without names, one without a currency
    day = D(2025, 6, 19)
    fact = spark.createDataFrame(
        [("act_1", day, Decimal("30.00"), "B", "C", "A", "M", "INR"),
         ("act_2", day, Decimal("10.00"), None, None, None, None, "INR"),
         ("act_2", D(2025, 5, 2), Decimal("60.00"), None, None, None, None, "INR"),
         ("act_3", day, Decimal("5.00"), "B", None, "A", None, None)],
        "ad_account_id string, dt date, spend decimal(18,2), business_name string, "
        "company_name string, ad_account_name string, business_manager_name string, "
        "currency_code string")

    def got(side):
        return {r.ad_account_id: (r.business_name, r.company_name, r.currency_code, float(r.total),
                                  r.share_total, r.share_yesterday)
                for r in portfolio.period_summary(fact, side, "2025-06-20").collect()}

    assert got("INR") == {"act_1": ("B", "C", "INR", 30.0, 30.0, 75.0),
                          "act_2": ("Unknown", "Unknown", "INR", 70.0, 70.0, 25.0)}
    assert got("other") == {"act_3": ("B", "Unknown", "Unknown", 5.0, 100.0, 100.0)}


@pytest.mark.parametrize("side", ["INR", "other"])
def test_period_shares_sum_to_100(spark, sf_dir, side):
    fact = spend.spend_fact_build(spark, sf_dir)
    rows = portfolio.period_summary(fact, side).agg(
        F.sum("share_total").alias("t"), F.sum("share_month").alias("m")).first()
    assert rows.t == pytest.approx(100.0)
    assert rows.m == pytest.approx(100.0)


def test_bucket_sums_equal_fact_total(spark, sf_dir):
    fact = spend.spend_fact_build(spark, sf_dir)
    total = fact.agg(F.sum("spend")).first()[0]
    per_grain = portfolio.spend_by_bucket_all_grains(fact).groupBy("grain") \
        .agg(F.sum("spend").alias("s")).collect()
    assert len(per_grain) == 5 and all(r.s == total for r in per_grain)


def test_fact_is_one_row_per_pair_and_order_free(spark, sf_dir):
    fact = spend.spend_fact_build(spark, sf_dir)
    assert fact.count() == fact.select("ad_account_id", "dt").distinct().count()
    merged = spend.daily_spend_merge(spark, sf_dir)
    dedup = spend.spend_fact_dedupe(spark, sf_dir)
    assert dedup.count() == merged.count()


def test_currency_override_replaces_store_value(spark):
    accounts = frame(spark, schemas.AD_ACCOUNTS, [
        {"ad_account_id": "act_1", "source": "legacy", "currency": "inr"},
        {"ad_account_id": "act_2", "source": "global", "currency": " usd "}])
    fixes = spark.createDataFrame([("act_1", "usd")], "ad_account_id string, currency string")
    from spendlens.plans.accounts import account_attributes
    got = {r.ad_account_id: r.currency_code for r in account_attributes(
        accounts, frame(spark, schemas.BUSINESS_PROFILES, []),
        frame(spark, schemas.BUSINESS_USERS, []), fixes).collect()}
    assert got == {"act_1": "USD", "act_2": "USD"}


def test_fact_does_not_depend_on_input_order(spark, sf_dir):
    from spendlens.sources.catalog import Catalog

    cat = Catalog(spark, sf_dir)
    shuffled = [cat.table(t).orderBy(F.rand(seed=9))
                for t in ("spend_daily", "ad_accounts", "business_profiles", "business_users")]
    a = spend.build_spend_fact(*shuffled, "2025-06-20").fact
    b = spend.spend_fact_from(cat, "2025-06-20")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_customer_lists_csv_and_flags(spark, scratch):
    from spendlens.plans import lists

    # a made-up list export: ragged columns padded with empty cells
    path = f"{scratch}/lists.csv"
    with open(path, "w") as fh:
        fh.write("list_a,list_b,media_buyer,list_c\n"
                 "act_1,act_2,Asha,act_3\n"
                 "act_4,act_1,Ravi,\n"
                 ",act_5,,\n"
                 "act_4,,,\n")
    a, b, c = lists.read_customer_lists(spark, path)
    assert sorted(r[0] for r in a.collect()) == ["act_1", "act_4"]
    assert sorted(r[0] for r in c.collect()) == ["act_3"]
    membership = lists.list_membership(a, b, c)
    fact = spark.createDataFrame(
        [("act_1", D(2024, 10, 1)), ("act_2", D(2024, 9, 30)), ("act_2", D(2024, 10, 1)),
         ("act_3", D(2024, 1, 1)), ("act_5", D(2025, 1, 1)), ("act_9", D(2025, 1, 1))],
        "ad_account_id string, dt date")
    got = {(r.ad_account_id, r.dt): (r.flag, r.media_buyer)
           for r in lists.flag_spend_rows(fact, membership).collect()}
    assert got == {("act_1", D(2024, 10, 1)): ("list_a", "Ravi"),
                   ("act_2", D(2024, 9, 30)): ("Others", "Asha"),
                   ("act_2", D(2024, 10, 1)): ("list_b", "Asha"),
                   ("act_3", D(2024, 1, 1)): ("list_c", "Null"),
                   ("act_5", D(2025, 1, 1)): ("Others", "Null"),
                   ("act_9", D(2025, 1, 1)): ("Others", "Null")}
    accounts = spark.createDataFrame([("act_1",), ("act_3",), ("act_9",), ("act_1",)],
                                     "ad_account_id string")
    alt = {r.ad_account_id: r.flag for r in lists.flag_accounts(accounts, membership).collect()}
    assert alt == {"act_1": "list_b", "act_3": "list_c", "act_9": "Others"}


def test_only_whole_valid_json_counts(spark):
    # Made-up texts: single quotes, trailing text and leading line breaks.
    owner = '[{"role": "owner", "business_user_id": "7"}]'
    story = '{"link_data": {"link": "http://a.example/"}}'
    feedback = '{"global": "{KEY= text}"}'
    forms = [lambda t: t, lambda t: "\n\t " + t + " \n", lambda t: t.replace('"', "'"),
             lambda t: t + " more", lambda t: t + t, lambda t: t[:-1], lambda t: t + "]",
             lambda t: t + "}", lambda t: t + "] more", lambda t: t + "} more", lambda t: t + "," + t,
             lambda t: t + ', "v": 1', lambda t: t + "], [1"]
    rows = spark.createDataFrame([(f(owner), f(story), f(feedback)) for f in forms],
                                 "o string, s string, f string")
    got = rows.select(json_fields.owner_user_id(F.col("o")), json_fields.story_link(F.col("s")),
                      json_fields.review_global_text(F.col("f"))).collect()
    valid = (7, "http://a.example/", "{KEY= text}")
    assert [tuple(r) for r in got] == [valid, valid] + [(None, None, None)] * (len(forms) - 2)

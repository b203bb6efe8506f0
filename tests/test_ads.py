import datetime as dt
from decimal import Decimal

from streamlake.operators import ads as ad

UTC = dt.timezone.utc
DAY = dt.datetime(2026, 3, 5, 10, 0, tzinfo=UTC)


def test_thousand_impressions_at_ten_dollars(spark):
    ads = spark.createDataFrame([(1, 100, Decimal("10.000000"))], "ad_id long, advertiser_id long, bid_cpm decimal(18,6)")
    events = spark.createDataFrame(
        [(i, DAY, 1, 7, 20, 30, "impression") for i in range(1000)] + [(0, DAY, 1, 7, 20, 30, "impression")],
        "event_id long, ts timestamp, ad_id long, article_id long, author_id long, reformer_id long, kind string",
    )
    charged = ad.charged_impressions(events, ads)
    share = ad.split_revenue(charged).first()
    assert share.impressions == 1000
    assert share.charge == Decimal("10.000000")
    assert (share.platform_share, share.author_share, share.reformer_share) == (
        Decimal("3.000000"), Decimal("4.000000"), Decimal("3.000000"))
    members = spark.createDataFrame([(100, "advertiser", Decimal("25.000000"))], "member_id long, role string, balance decimal(18,6)")
    closing = ad.settle(charged, ads, members).first()
    assert closing.closing == Decimal("15.000000")
    ledger = ad.advertiser_ledger(charged, ad.advertiser_openings(members)).first()
    assert ledger.balance == Decimal("15.000000")


def test_shares_add_up_with_rounding_and_missing_reformer(spark):
    ads = spark.createDataFrame([(1, 100, Decimal("3.333333"))], "ad_id long, advertiser_id long, bid_cpm decimal(18,6)")
    events = spark.createDataFrame(
        [(i, DAY, 1, 7, 20, None, "impression") for i in range(7)],
        "event_id long, ts timestamp, ad_id long, article_id long, author_id long, reformer_id long, kind string",
    )
    row = ad.split_revenue(ad.charged_impressions(events, ads)).first()
    assert row.reformer_share == Decimal("0")
    assert row.platform_share + row.author_share + row.reformer_share == row.charge


def test_cap_claims_refuses_repeats_and_fourth(spark):
    t0 = dt.datetime(2026, 3, 2, tzinfo=UTC)
    rows = [
        (1, 9, 501, t0, None),
        (2, 9, 502, t0 + dt.timedelta(minutes=1), t0),
        (3, 9, 501, t0 + dt.timedelta(minutes=2), None),
        (4, 9, 503, t0 + dt.timedelta(minutes=3), None),
        (5, 9, 504, t0 + dt.timedelta(minutes=4), None),
    ]
    claims = spark.createDataFrame(rows, "claim_id long, article_id long, reformer_id long, claimed_at timestamp, submitted_at timestamp")
    got = {r.claim_id: (r.accepted, r.slot, r.reason) for r in ad.cap_claims(claims).collect()}
    assert got == {1: (True, 1, None), 2: (True, 2, None), 3: (False, None, "repeat"), 4: (True, 3, None), 5: (False, None, "full")}


def test_tag_match_ignores_case_and_padding(spark):
    authors = spark.createDataFrame([(1, [" Sport", "music", "MUSIC"]), (2, None)], "author_id long, tags array<string>")
    ads = spark.createDataFrame(
        [(10, Decimal("1"), ["sport", "Music "]), (11, Decimal("5"), ["music"]), (12, Decimal("9"), ["news"])],
        "ad_id long, bid_cpm decimal(18,6), tags array<string>",
    )
    got = [(r.author_id, r.ad_id, r.overlap, r.rank) for r in ad.match_by_tags(authors, ads, 10).orderBy("rank").collect()]
    assert got == [(1, 10, 2, 1), (1, 11, 1, 2)]


def test_long_tag_lists_match_like_all_others(spark):
    tags = [f"t{i}" for i in range(12)]
    authors = [(1, tags[:3]), (2, tags), (3, ["\tT0 ", "other"]), (4, None)]
    ads = [(10, Decimal("1.0"), tags[:2]), (11, Decimal("2.0"), tags), (12, Decimal("3.0"), tags[5:7]), (13, Decimal("1.0"), ["none"])]
    found = ad.match_by_tags(
        spark.createDataFrame(authors, "author_id long, tags array<string>"),
        spark.createDataFrame(ads, "ad_id long, bid_cpm decimal(18,6), tags array<string>"),
    )
    assert sorted((r.author_id, r["rank"], r.ad_id, r.overlap) for r in found.collect()) == [
        (1, 1, 11, 3), (1, 2, 10, 2), (2, 1, 11, 12), (2, 2, 12, 2), (2, 3, 10, 2), (3, 1, 11, 1), (3, 2, 10, 1)]


def test_budget_alert_names_the_first_hour_below_zero(spark):
    def at(day, hour):
        return dt.datetime(2026, 3, day, hour, 30, tzinfo=UTC)

    # One dollar an hour on three hours of the 5th, from an opening balance of 1.5; a payment on the 6th comes twice.
    charged = spark.createDataFrame(
        [(100, at(5, h).replace(minute=0), 1000, Decimal("0.001")) for h in (3, 4, 9)] + [(100, at(6, 8).replace(minute=0), 1000, Decimal("0.002"))],
        "advertiser_id long, hour_start timestamp, impressions long, unit_price decimal(18,6)",
    )
    movements = spark.createDataFrame(
        [(1, 100, Decimal("2"), at(5, 20)), (1, 100, Decimal("2"), at(5, 20)), (2, 100, None, at(6, 1))],
        "movement_id long, advertiser_id long, amount decimal(18,6), booked_at timestamp",
    )
    openings = spark.createDataFrame([(100, Decimal("1.5"))], "advertiser_id long, opening decimal(18,6)")
    alerts = [tuple(r)[1:] for r in ad.budget_alerts(charged, movements, openings).orderBy("day").collect()]
    assert [(d.day, h.hour, float(start), float(end)) for d, h, start, end in alerts] == [(5, 4, 1.5, -0.5), (6, 8, 0.5, -1.5)]


def test_scores_move_toward_the_click_rate(spark):
    members = spark.createDataFrame(
        [(1, "author", 2.0, None), (2, "author", 4.0, None), (3, "author", 3.0, None), (9, "reformer", None, 5.0)],
        "member_id long, role string, rating double, ability double",
    )
    # Author 1 gets no click on two impressions, author 2 one on two; author 3 and the reformer have no events.
    events = spark.createDataFrame(
        [(1, 1, "impression"), (2, 1, "impression"), (3, 2, "impression"), (4, 2, "impression"), (5, 2, "click"), (5, 2, "click")],
        "event_id long, author_id long, kind string",
    ).selectExpr("*", "cast(null as long) as reformer_id")
    new = {r.member_id: (r.clicks, r.new_value) for r in ad.update_scores(members, events, alpha=0.5).collect()}
    # Targets stay between the role's lowest and highest value: 0 becomes 2, and 8 becomes 4.
    assert new == {1: (0, 2.0), 2: (1, 4.0), 3: (0, 3.0), 9: (0, 5.0)}

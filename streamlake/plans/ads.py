"""Ad marketplace jobs over ``members``, ``ads``, ``claims`` and ``ad_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.functions.time import utc_day
from streamlake.operators import ads as ad
from streamlake.plans.common import stream_to_state
from streamlake.session import run_folder, use_utc
from streamlake.sources.files import replay_by_hour
from streamlake.sources.tables import table
from streamlake.streaming.replays import dedup_losses, dedup_progress
from streamlake.streaming.windows import flat_windows, tumbling_counts

# DuckDB statements of the same rules.
TAG_MATCHED_ADS_SQL = """
WITH aut AS (SELECT DISTINCT author_id, lower(trim(t)) AS tag
            FROM (SELECT member_id AS author_id, unnest(tags) AS t FROM members WHERE role = 'author')),
     adt AS (SELECT DISTINCT ad_id, bid_cpm, lower(trim(t)) AS tag FROM (SELECT ad_id, bid_cpm, unnest(tags) AS t FROM ads)),
     ov AS (SELECT author_id, ad_id, bid_cpm, count(*) AS overlap FROM aut JOIN adt USING (tag) GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY overlap DESC, bid_cpm DESC, ad_id) AS rank FROM ov)
SELECT author_id, ad_id, CAST(overlap AS INTEGER) AS overlap, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
"""

ELIGIBLE_PLACEMENTS_SQL = """
SELECT claim_id, reason IS NULL AS eligible, reason FROM (
  SELECT c.claim_id,
    CASE WHEN a.ad_id IS NULL THEN 'ad'
         WHEN NOT coalesce(au.accepts_ads, false) THEN 'accepts'
         WHEN au.allowed_ad_types IS NOT NULL AND NOT coalesce(list_contains(au.allowed_ad_types, a.ad_type), false) THEN 'type'
         WHEN a.min_readers IS NOT NULL AND (au.readers IS NULL OR au.readers < a.min_readers) THEN 'readers'
         WHEN a.min_ability IS NOT NULL AND (r.ability IS NULL OR r.ability < a.min_ability) THEN 'ability'
         WHEN coalesce(list_contains(au.blocked_ads, c.ad_id), false) THEN 'author_blocks_ad'
         WHEN coalesce(list_contains(au.blocked_members, c.reformer_id), false) THEN 'author_blocks_reformer'
         WHEN coalesce(list_contains(v.blocked_members, c.author_id), false) THEN 'advertiser_blocks_author'
         WHEN coalesce(list_contains(v.blocked_members, c.reformer_id), false) THEN 'advertiser_blocks_reformer'
    END AS reason
  FROM claims c
  LEFT JOIN ads a ON c.ad_id = a.ad_id
  LEFT JOIN members au ON au.member_id = c.author_id
  LEFT JOIN members r ON r.member_id = c.reformer_id
  LEFT JOIN members v ON v.member_id = a.advertiser_id
  WHERE c.ad_id IS NOT NULL)
"""

CAPPED_CTE = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY article_id, reformer_id ORDER BY claimed_at, claim_id) AS rr FROM claims),
s AS (SELECT claim_id, row_number() OVER (PARTITION BY article_id ORDER BY claimed_at, claim_id) AS n FROM f WHERE rr = 1),
capped AS (
  SELECT f.claim_id, f.article_id, f.reformer_id, coalesce(s.n <= 3, false) AS accepted,
         CASE WHEN s.n <= 3 THEN CAST(s.n AS INTEGER) END AS slot,
         CASE WHEN f.rr > 1 THEN 'repeat' WHEN s.n > 3 THEN 'full' END AS reason,
         f.claimed_at, f.submitted_at
  FROM f LEFT JOIN s USING (claim_id)),
best AS (
  SELECT article_id, claim_id, reformer_id, submitted_at FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.article_id
             ORDER BY m.achievement DESC NULLS LAST, m.ability DESC NULLS LAST, c.submitted_at, c.claim_id) AS k
    FROM capped c LEFT JOIN members m ON m.member_id = c.reformer_id
    WHERE c.accepted AND c.submitted_at IS NOT NULL) WHERE k = 1)
"""
CAPPED_CLAIMS_SQL = CAPPED_CTE + "SELECT claim_id, article_id, reformer_id, accepted, slot, reason FROM capped"
BEST_WORKS_SQL = CAPPED_CTE + "SELECT * FROM best"
CLAIM_POOL_SUMMARY_SQL = CAPPED_CTE + """
SELECT c.article_id, count(*) AS claims, count(*) FILTER (WHERE accepted) AS accepted,
       count(*) FILTER (WHERE NOT accepted) AS refused,
       count(*) FILTER (WHERE accepted AND c.submitted_at IS NOT NULL) AS submitted,
       any_value(b.claim_id) AS chosen_claim_id, min(c.claimed_at) AS first_claim_at
FROM capped c LEFT JOIN best b USING (article_id) GROUP BY c.article_id"""
WORKS_TO_PUBLISH_SQL = CAPPED_CTE + ", e AS (" + ELIGIBLE_PLACEMENTS_SQL + """),
w AS (SELECT c.article_id, c.claim_id, k.author_id, k.reformer_id, k.ad_id, coalesce(e.eligible, false) AS fit,
             row_number() OVER (PARTITION BY c.article_id ORDER BY coalesce(e.eligible, false) DESC, m.achievement DESC NULLS LAST,
                                m.ability DESC NULLS LAST, c.submitted_at, c.claim_id) AS place
      FROM capped c JOIN claims k USING (claim_id) LEFT JOIN e USING (claim_id) LEFT JOIN members m ON m.member_id = c.reformer_id
      WHERE c.accepted AND c.submitted_at IS NOT NULL)
SELECT a.article_id, CASE WHEN bool_or(fit) THEN 'publish' WHEN count(w.claim_id) > 0 THEN 'rejected' ELSE 'waiting' END AS status,
       count(w.claim_id) AS works, count(*) FILTER (WHERE fit) AS publishable,
       max(w.claim_id) FILTER (WHERE fit AND place = 1), max(author_id) FILTER (WHERE fit AND place = 1),
       max(reformer_id) FILTER (WHERE fit AND place = 1), max(ad_id) FILTER (WHERE fit AND place = 1)
FROM (SELECT DISTINCT article_id FROM claims) a LEFT JOIN w USING (article_id) GROUP BY a.article_id"""

EVENTS_CTE = """
WITH ev AS (SELECT DISTINCT * FROM ad_events),
imp AS (SELECT e.*, a.advertiser_id, CAST(round(a.bid_cpm * 0.001, 6) AS DECIMAL(18,6)) AS unit,
               DATE '1970-01-01' + CAST(epoch_us(e.ts) // 86400000000 AS INTEGER) AS day
        FROM ev e JOIN ads a USING (ad_id) WHERE e.kind = 'impression'),
shares AS (
  SELECT *, CAST(charge - author_share - reformer_share AS DECIMAL(18,6)) AS platform_share FROM (
    SELECT ad_id, article_id, author_id, reformer_id, day, count(*) AS impressions,
           CAST(count(*) * any_value(unit) AS DECIMAL(18,6)) AS charge,
           CAST(round(count(*) * any_value(unit) * 0.40, 6) AS DECIMAL(18,6)) AS author_share,
           CASE WHEN reformer_id IS NULL THEN CAST(0 AS DECIMAL(18,6))
                ELSE CAST(round(count(*) * any_value(unit) * 0.30, 6) AS DECIMAL(18,6)) END AS reformer_share
    FROM imp GROUP BY ad_id, article_id, author_id, reformer_id, day)),
daily AS (
  SELECT advertiser_id, day, count(*) AS impressions, CAST(sum(unit) AS DECIMAL(18,6)) AS charge
  FROM imp GROUP BY ALL),
opening AS (SELECT member_id AS advertiser_id, balance FROM members WHERE role = 'advertiser')
"""
AD_PERFORMANCE_HOURLY_SQL = EVENTS_CTE + """
SELECT ad_id, to_timestamp(epoch_us(ts) // 3600000000 * 3600) AS hour_start,
       count(*) FILTER (WHERE kind = 'impression') AS impressions, count(*) FILTER (WHERE kind = 'click') AS clicks,
       CASE WHEN count(*) FILTER (WHERE kind = 'impression') > 0
            THEN count(*) FILTER (WHERE kind = 'click') / count(*) FILTER (WHERE kind = 'impression') END AS ctr
FROM ev GROUP BY ALL"""
REVENUE_SHARES_SQL = EVENTS_CTE + """
SELECT ad_id, article_id, author_id, reformer_id, day, impressions, charge, platform_share, author_share, reformer_share
FROM shares"""
ADVERTISER_BALANCES_SQL = EVENTS_CTE + """
SELECT d.advertiser_id, d.day, d.impressions, d.charge,
       CAST(coalesce(o.balance, 0) - sum(d.charge) OVER (PARTITION BY d.advertiser_id ORDER BY d.day) AS DECIMAL(18,6)) AS balance
FROM daily d LEFT JOIN opening o USING (advertiser_id)"""
MEMBER_PAYOUTS_SQL = EVENTS_CTE + """
SELECT 'author' AS party, author_id AS member_id, CAST(sum(author_share) AS DECIMAL(18,6)) AS amount FROM shares GROUP BY author_id
UNION ALL
SELECT 'reformer', reformer_id, CAST(sum(reformer_share) AS DECIMAL(18,6)) FROM shares WHERE reformer_id IS NOT NULL GROUP BY reformer_id
UNION ALL
SELECT 'platform', NULL, CAST(coalesce(sum(platform_share), 0) AS DECIMAL(18,6)) FROM shares"""
AD_SETTLEMENT_SQL = EVENTS_CTE + """
, adv AS (SELECT advertiser_id FROM ads UNION SELECT advertiser_id FROM opening),
tot AS (SELECT advertiser_id, count(*) AS impressions, sum(unit) AS charged FROM imp GROUP BY ALL)
SELECT adv.advertiser_id, CAST(coalesce(o.balance, 0) AS DECIMAL(18,6)) AS opening,
       CAST(coalesce(t.impressions, 0) AS BIGINT) AS impressions,
       CAST(coalesce(t.charged, 0) AS DECIMAL(18,6)) AS charged,
       CAST(coalesce(o.balance, 0) - coalesce(t.charged, 0) AS DECIMAL(18,6)) AS closing
FROM adv LEFT JOIN opening o USING (advertiser_id) LEFT JOIN tot t USING (advertiser_id)"""
AD_BUDGET_ALERTS_SQL = EVENTS_CTE + """
, changes AS (
  SELECT advertiser_id, epoch_us(ts) // 3600000000 AS h, -unit AS change FROM imp
  UNION ALL
  SELECT advertiser_id, epoch_us(booked_at) // 3600000000, coalesce(amount, 0) FROM (SELECT DISTINCT * FROM account_movements)),
hourly AS (SELECT advertiser_id, h, sum(change) AS change FROM changes GROUP BY ALL),
run AS (
  SELECT c.advertiser_id, h, h // 24 AS d, change,
         coalesce(o.balance, 0) + sum(change) OVER (PARTITION BY c.advertiser_id ORDER BY h) AS after
  FROM hourly c LEFT JOIN opening o USING (advertiser_id)),
days AS (SELECT advertiser_id, d, min_by(after - change, h) AS start, min(h) FILTER (WHERE after < 0) AS h FROM run GROUP BY ALL)
SELECT advertiser_id, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, to_timestamp(h * 3600) AS hour_start,
       CAST(start AS DECIMAL(18,6)) AS day_start_balance, CAST(after AS DECIMAL(18,6)) AS balance
FROM days JOIN run USING (advertiser_id, d, h) WHERE start >= 0"""
AD_SERVING_VIEW_SQL = EVENTS_CTE + """
SELECT ad_id, DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day,
       count(*) FILTER (WHERE kind = 'impression') AS impressions, count(*) FILTER (WHERE kind = 'click') AS clicks
FROM ev GROUP BY ALL"""
TUMBLING_EVENT_COUNTS_SQL = """
SELECT to_timestamp(epoch_us(ts) // 60000000 * 60) AS window_start, to_timestamp(epoch_us(ts) // 60000000 * 60 + 60) AS window_end,
       kind, count(DISTINCT event_id) AS events
FROM ad_events GROUP BY ALL"""

# Events received before this instant are in the batch view, the rest in the speed view.
SERVING_CUTOFF = "2026-03-23 00:00:00"


def _load(spark: SparkSession, sf_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [table(spark, sf_dir, n) for n in names]


def _store(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def tag_matched_ads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per author, the ten ads sharing most normalised tags."""
    members, ads = _load(spark, sf_dir, "members", "ads")
    authors = members.where(F.col("role") == "author").select(F.col("member_id").alias("author_id"), "tags")
    return ad.match_by_tags(authors, ads, 10)


def eligible_placements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each claimed work checked against the placement rules, with the first failed rule."""
    claims, members, ads = _load(spark, sf_dir, "claims", "members", "ads")
    return ad.eligible_placements(claims, members, ads)


def capped_claims(spark: SparkSession, sf_dir: str) -> DataFrame:
    """At most three reformers per article; repeats and late claims refused."""
    (claims,) = _load(spark, sf_dir, "claims")
    return ad.cap_claims(claims).drop("claimed_at", "submitted_at")


def best_works(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The chosen work per article among accepted, submitted claims."""
    claims, members = _load(spark, sf_dir, "claims", "members")
    return ad.best_work(ad.cap_claims(claims), members)


def claim_pool_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Claims, accepted, refused, submitted and chosen work per article."""
    claims, members = _load(spark, sf_dir, "claims", "members")
    capped = ad.cap_claims(claims)
    return ad.claim_pool(capped, ad.best_work(capped, members))


def works_to_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which reformed work of each article goes live: the best one that passes every placement rule."""
    return ad.works_to_publish(*_load(spark, sf_dir, "claims", "members", "ads"))


def ad_performance_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impressions, clicks and click rate per ad and event-time hour."""
    (events,) = _load(spark, sf_dir, "ad_events")
    perf = ad.ad_performance(ad.distinct_events(events), ["ad_id"], 3600)
    return perf.select("ad_id", F.col("bucket_start").alias("hour_start"), "impressions", "clicks", "ctr")


def advertiser_balances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily ledger of advertiser balances after impression charges."""
    events, ads, members = _load(spark, sf_dir, "ad_events", "ads", "members")
    return ad.advertiser_ledger(ad.charged_impressions(events, ads, ["day"]), ad.advertiser_openings(members))


def ad_budget_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days on which an advertiser's balance falls below zero, with the hour it happened."""
    events, ads, members, movements = _load(spark, sf_dir, "ad_events", "ads", "members", "account_movements")
    return ad.budget_alerts(ad.charged_impressions(events, ads, ["hour_start"]), movements, ad.advertiser_openings(members))


def revenue_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each charge split between platform, author and reformer."""
    events, ads = _load(spark, sf_dir, "ad_events", "ads")
    return ad.split_revenue(ad.charged_impressions(events, ads))


def member_payouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total earned per author, reformer and the platform."""
    events, ads = _load(spark, sf_dir, "ad_events", "ads")
    return ad.payouts(ad.split_revenue(ad.charged_impressions(events, ads)))


def ad_settlement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Close the period: store the daily ledger, the revenue shares and the closing balances.

    Distinct impressions are counted and priced once; the counts are kept for the three outputs.
    """
    events, ads, members = _load(spark, sf_dir, "ad_events", "ads", "members")
    root = run_folder(spark, "ad_settlement")
    charged = _store(ad.charged_impressions(events, ads), f"{root}/charged_impressions")
    ad.advertiser_ledger(charged, ad.advertiser_openings(members)).write.parquet(f"{root}/ledger")
    ad.split_revenue(charged).write.parquet(f"{root}/revenue_shares")
    return _store(ad.settle(charged, ads, members), f"{root}/closing")


def member_score_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reformer ability and author rating moved toward the click rate of their works."""
    members, events = _load(spark, sf_dir, "members", "ad_events")
    return ad.update_scores(members, events)


def _daily_delivery(events: DataFrame) -> DataFrame:
    return events.groupBy("ad_id", utc_day("ts").alias("day")).agg(
        F.count_if(F.col("kind") == "impression").alias("impressions"),
        F.count_if(F.col("kind") == "click").alias("clicks"),
    )


def ad_serving_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One delivery view: a stored batch view of older events plus a streaming speed view.

    Events received before the cutoff are counted by a batch job and stored; later
    events are counted by a stream. Replays are dropped by event id without a watermark, so
    no event is too late to count; the stream's state holds one id per event.
    The view adds the two by (ad_id, day).
    """
    use_utc(spark)
    cutoff = F.to_timestamp(F.lit(SERVING_CUTOFF))
    events = table(spark, sf_dir, "ad_events")
    batch_view = _store(
        _daily_delivery(ad.distinct_events(events.where(F.col("received_at") < cutoff))),
        run_folder(spark, "ad_batch_view"),
    )
    recent = table(spark, sf_dir, "ad_events", streaming=True).where(F.col("received_at") >= cutoff)
    deduped = recent.dropDuplicates(["event_id"])
    speed_view = stream_to_state(_daily_delivery(deduped), "ad_speed_view", ["ad_id", "day", "impressions", "clicks"])
    return ad_serving_union(batch_view, speed_view)


def ad_serving_union(batch_view: DataFrame, speed_view: DataFrame) -> DataFrame:
    """Serve batch and speed views as one, adding their counts per (ad_id, day)."""
    return (
        batch_view.unionByName(speed_view)
        .groupBy("ad_id", "day")
        .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    )


def tumbling_event_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct ad events per one-minute event-time window and kind, read as a stream.

    Replays are dropped by event id without a watermark: however late an event is, it counts
    in its own minute. The stream's state holds one id per event.
    """
    use_utc(spark)
    events = table(spark, sf_dir, "ad_events", streaming=True)
    deduped = events.dropDuplicates(["event_id"])
    counts = tumbling_counts(deduped, "ts", ["kind"], "1 minute", "events")
    result = stream_to_state(counts, "tumbling_event_counts", ["window", "kind", "events"])
    return flat_windows(result, ["kind", "events"])


def stream_dedup_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What replay removal under a 10-minute watermark holds and loses per arrival hour, to choose the delay.

    A live stream gets one arrival hour per trigger; the state rows and passed events are Spark's own reports.
    """
    use_utc(spark)
    events = table(spark, sf_dir, "ad_events").select("event_id", "ts", "received_at")
    return replay_removal_report(events)


def replay_removal_report(events: DataFrame) -> DataFrame:
    """``stream_dedup_state`` of any table with event_id, ts and received_at."""
    spark = events.sparkSession
    stream = replay_by_hour(events, "received_at", run_folder(spark, "hourly_ad_events"))
    hours = events.select(F.date_trunc("hour", "received_at")).distinct().count()
    progress = dedup_progress(stream, "event_id", "ts", "600 seconds", hours)
    return dedup_losses(events, "received_at", "event_id", "ts", progress, 600)

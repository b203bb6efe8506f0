"""Ad marketplace: targeting, eligibility, claims, delivery results, billing and payouts.

Money is ``decimal(18,6)`` throughout. The unit price of an impression is the bid per
1,000 impressions divided by 1,000 and rounded half up to 6 decimals; shares are rounded
half up to 6 decimals and the platform takes the remainder, so shares add up exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlake.functions.time import utc_day, utc_floor
from streamlake.operators.ranking import first_by, top_k

MONEY = "decimal(18,6)"
# Revenue split of every charge: platform 30%, author 40%, reformer 30%.
AUTHOR_SHARE = "0.40"
REFORMER_SHARE = "0.30"
PLATFORM_SHARE = "0.30"
# Claims an article accepts.
CLAIM_SLOTS = 3


def _money(c: Column) -> Column:
    return c.cast(MONEY)


def normalised_tags(c: Column) -> Column:
    """Trimmed, lower-cased, distinct tags; a null list or a null tag adds none."""
    cleaned = F.transform(F.coalesce(c, F.array().cast("array<string>")), lambda t: F.lower(F.btrim(t, F.lit(WHITE_SPACE))))
    return F.array_distinct(F.filter(cleaned, lambda t: t.isNotNull()))


# What is trimmed off tags: blanks, tabs and line ends.
WHITE_SPACE = " \t\n\x0b\f\r"


# Longest tag list whose subsets are enumerated for the tag index (2^n - 1 subsets each).
MAX_SUBSET_TAGS = 8
_SUBSET_SEP = "\u0001"


def _subset_keys(tags: Column) -> Column:
    """Every non-empty subset of a sorted, distinct tag list, each as one text key."""
    n = F.size(tags)
    masks = F.sequence(F.lit(1), F.pow(F.lit(2), n).cast("int") - 1)
    return F.transform(
        masks,
        lambda m: F.concat_ws(_SUBSET_SEP, F.filter(tags, lambda _, i: m.bitwiseAND(F.pow(F.lit(2), i).cast("int")) != 0)),
    )


def match_by_tags(authors: DataFrame, ads: DataFrame, k: int = 10) -> DataFrame:
    """For each author the ``k`` ads sharing most tags; ties by bid descending, then ad id.

    Exact without forming every (author, ad) pair that shares a tag. Every tag subset
    keeps only its ``k`` best ads by (bid, ad id). If an ad is missing from the list of
    the tags it shares with an author, ``k`` ads that share at least those tags rank
    ahead of it. So each author's candidates are the lists of its own tag subsets,
    scored by their true overlap. Only authors and ads whose own tag list is too long to
    enumerate its subsets meet by an equi-join on the tag instead.
    """
    a = authors.select("author_id", F.array_sort(normalised_tags(F.col("tags"))).alias("a_tags"))
    d = ads.select("ad_id", "bid_cpm", F.array_sort(normalised_tags(F.col("tags"))).alias("d_tags"))
    order = [F.desc("overlap"), F.desc("bid_cpm"), F.asc("ad_id")]
    long_a, long_d = F.size("a_tags") > MAX_SUBSET_TAGS, F.size("d_tags") > MAX_SUBSET_TAGS

    def subsets(rows: DataFrame, tags: str) -> DataFrame:
        short = rows.where(F.size(tags).between(1, MAX_SUBSET_TAGS))
        return short.withColumn("subset", F.explode(_subset_keys(F.col(tags)))).drop(tags)

    def sharing(some_authors: DataFrame, some_ads: DataFrame) -> DataFrame:
        author_tags = some_authors.select("author_id", F.explode("a_tags").alias("tag"))
        return author_tags.join(some_ads.select("ad_id", F.explode("d_tags").alias("tag")), "tag").select("author_id", "ad_id")

    index = top_k(subsets(d, "d_tags"), ["subset"], [F.desc("bid_cpm"), F.asc("ad_id")], k).select("subset", "ad_id")
    candidates = subsets(a, "a_tags").join(index, "subset").select("author_id", "ad_id")
    candidates = candidates.union(sharing(a.where(long_a), d)).union(sharing(a.where(~long_a), d.where(long_d))).distinct()
    scored = (
        candidates.join(a, "author_id")
        .join(d, "ad_id")
        .select("author_id", "ad_id", "bid_cpm", F.size(F.array_intersect("a_tags", "d_tags")).cast("int").alias("overlap"))
    )
    ranked = top_k(scored.where(F.col("overlap") > 0), ["author_id"], order, k)
    return ranked.select("author_id", "ad_id", "overlap", F.col("rank").cast("int").alias("rank"))


def _contains(arr: Column, value: Column) -> Column:
    return F.coalesce(F.array_contains(arr, value), F.lit(False))


def eligible_placements(claims: DataFrame, members: DataFrame, ads: DataFrame) -> DataFrame:
    """Check each claimed work against ad standards, author choices and four blacklists.

    ``reason`` names the first failed rule; ``eligible`` is true when all pass.
    """
    author = members.select(
        F.col("member_id").alias("author_id"),
        F.col("accepts_ads").alias("a_accepts"),
        F.col("allowed_ad_types").alias("a_types"),
        F.col("readers").alias("a_readers"),
        F.col("blocked_ads").alias("a_blocked_ads"),
        F.col("blocked_members").alias("a_blocked_members"),
    )
    reformer = members.select(F.col("member_id").alias("reformer_id"), F.col("ability").alias("r_ability"))
    advertiser = members.select(
        F.col("member_id").alias("advertiser_id"), F.col("blocked_members").alias("v_blocked_members")
    )
    ad = ads.select("ad_id", "advertiser_id", "ad_type", "min_readers", "min_ability", F.lit(True).alias("ad_known"))
    placed = (
        claims.where(F.col("ad_id").isNotNull())
        .select("claim_id", "author_id", "reformer_id", "ad_id")
        .join(ad, "ad_id", "left")
        .join(author, "author_id", "left")
        .join(reformer, "reformer_id", "left")
        .join(advertiser, "advertiser_id", "left")
    )
    c = F.col
    reason = (
        F.when(c("ad_known").isNull(), F.lit("ad"))
        .when(~F.coalesce(c("a_accepts"), F.lit(False)), F.lit("accepts"))
        .when(c("a_types").isNotNull() & ~_contains(c("a_types"), c("ad_type")), F.lit("type"))
        .when(
            c("min_readers").isNotNull() & (c("a_readers").isNull() | (c("a_readers") < c("min_readers"))),
            F.lit("readers"),
        )
        .when(
            c("min_ability").isNotNull() & (c("r_ability").isNull() | (c("r_ability") < c("min_ability"))),
            F.lit("ability"),
        )
        .when(_contains(c("a_blocked_ads"), c("ad_id")), F.lit("author_blocks_ad"))
        .when(_contains(c("a_blocked_members"), c("reformer_id")), F.lit("author_blocks_reformer"))
        .when(_contains(c("v_blocked_members"), c("author_id")), F.lit("advertiser_blocks_author"))
        .when(_contains(c("v_blocked_members"), c("reformer_id")), F.lit("advertiser_blocks_reformer"))
    )
    return placed.select("claim_id", reason.isNull().alias("eligible"), reason.alias("reason"))


def cap_claims(claims: DataFrame, limit: int = CLAIM_SLOTS) -> DataFrame:
    """At most ``limit`` reformers per article: earliest first claims win.

    A reformer's later claim on the same article is a 'repeat' and takes no slot; first
    claims beyond the limit are refused as 'full'.
    """
    first = first_by(claims, ["article_id", "reformer_id"], [F.col("claimed_at"), F.col("claim_id")], ["claim_id"])
    flagged = claims.join(first.select("claim_id", F.lit(True).alias("is_first")), "claim_id", "left")
    slots = top_k(flagged.where(F.col("is_first")), ["article_id"], [F.asc("claimed_at"), F.asc("claim_id")], limit, "slot")
    out = flagged.join(slots.select("claim_id", F.col("slot").cast("int").alias("slot")), "claim_id", "left")
    reason = F.when(F.col("slot").isNotNull(), F.lit(None).cast("string")).when(
        F.col("is_first").isNull(), F.lit("repeat")
    ).otherwise(F.lit("full"))
    return out.select(
        "claim_id",
        "article_id",
        "reformer_id",
        F.col("slot").isNotNull().alias("accepted"),
        "slot",
        reason.alias("reason"),
        "claimed_at",
        "submitted_at",
    )


def _submitted_works(capped: DataFrame, reformers: DataFrame) -> DataFrame:
    """Accepted, submitted claims with their reformer's record."""
    return capped.where(F.col("accepted") & F.col("submitted_at").isNotNull()).join(
        reformers.select(F.col("member_id").alias("reformer_id"), "achievement", "ability"), "reformer_id", "left"
    )


# The better of two works sorts first: higher achievement, higher ability, earlier submission, smaller
# claim id; nulls rank below any value.
def _work_order() -> list[Column]:
    return [
        F.col("achievement").isNull(),
        -F.col("achievement"),
        F.col("ability").isNull(),
        -F.col("ability"),
        F.col("submitted_at"),
        F.col("claim_id"),
    ]


def best_work(capped: DataFrame, reformers: DataFrame) -> DataFrame:
    """The best work per article among accepted, submitted claims."""
    works = _submitted_works(capped, reformers)
    return first_by(works, ["article_id"], _work_order(), ["claim_id", "reformer_id", "submitted_at"])


def works_to_publish(claims: DataFrame, members: DataFrame, ads: DataFrame) -> DataFrame:
    """Per article, the best work that passes every placement rule, or why nothing is published.

    ``status`` is 'publish', 'rejected' when there are works but none passes, or 'waiting'
    when no accepted claim has been submitted.
    """
    works = _submitted_works(cap_claims(claims), members)
    passed = eligible_placements(claims, members, ads).where("eligible").select("claim_id")
    publishable = works.join(passed, "claim_id").join(claims.select("claim_id", "author_id", "ad_id"), "claim_id")
    chosen = first_by(publishable, ["article_id"], _work_order(), ["claim_id", "author_id", "reformer_id", "ad_id"])
    none = F.lit(0).cast("bigint")
    count = F.count(F.lit(1))
    status = F.when(F.col("publishable") > 0, F.lit("publish")).when(F.col("works") > 0, F.lit("rejected"))
    return (
        claims.select("article_id")
        .distinct()
        .join(works.groupBy("article_id").agg(count.alias("works")), "article_id", "left")
        .join(publishable.groupBy("article_id").agg(count.alias("publishable")), "article_id", "left")
        .join(chosen, "article_id", "left")
        .select(
            "article_id",
            F.coalesce(status, F.lit("waiting")).alias("status"),
            F.coalesce("works", none).alias("works"),
            F.coalesce("publishable", none).alias("publishable"),
            "claim_id",
            "author_id",
            "reformer_id",
            "ad_id",
        )
    )


def claim_pool(capped: DataFrame, best: DataFrame) -> DataFrame:
    """Claims, accepted, refused, submitted and the chosen work per article."""
    per_article = capped.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(F.col("accepted") & F.col("submitted_at").isNotNull()).alias("submitted"),
        F.min("claimed_at").alias("first_claim_at"),
    )
    chosen = best.select("article_id", F.col("claim_id").alias("chosen_claim_id"))
    return per_article.join(chosen, "article_id", "left").select(
        "article_id",
        "claims",
        "accepted",
        (F.col("claims") - F.col("accepted")).alias("refused"),
        "submitted",
        "chosen_claim_id",
        "first_claim_at",
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """Drop replayed deliveries: one row per event_id (replays are identical rows)."""
    return events.dropDuplicates(["event_id"])


def ad_performance(events: DataFrame, keys: list[str], seconds: int) -> DataFrame:
    """Impressions, clicks and click rate per key and event-time bucket of ``seconds``."""
    bucket = utc_floor("ts", seconds)
    counted = events.groupBy(*keys, bucket.alias("bucket_start")).agg(
        F.count_if(F.col("kind") == "impression").alias("impressions"),
        F.count_if(F.col("kind") == "click").alias("clicks"),
    )
    ctr = F.when(F.col("impressions") > 0, F.col("clicks") / F.col("impressions"))
    return counted.withColumn("ctr", ctr)


def unit_prices(ads: DataFrame) -> DataFrame:
    """Price of one impression per ad: bid per 1,000 over 1,000, rounded half up to 6 decimals."""
    return ads.select("ad_id", "advertiser_id", _money(F.round(F.col("bid_cpm") / F.lit(1000), 6)).alias("unit_price"))


def charged_impressions(
    events: DataFrame, ads: DataFrame, per: Sequence[str] = ("article_id", "author_id", "reformer_id", "day")
) -> DataFrame:
    """Distinct impressions of known ads, counted per ad and ``per``, with their unit price.

    ``per`` names event columns, or the UTC ``day`` or ``hour_start`` of an event. Impressions are
    counted before the ads join, so one ad with a large share of them joins as few rows.
    """
    impressions = distinct_events(events.where(F.col("kind") == "impression"))
    timed = impressions.withColumns({"day": utc_day("ts"), "hour_start": utc_floor("ts", 3600)})
    return timed.groupBy("ad_id", *per).agg(F.count(F.lit(1)).alias("impressions")).join(unit_prices(ads), "ad_id")


def _charge() -> Column:
    return F.col("impressions") * F.col("unit_price")


def split_revenue(charged: DataFrame) -> DataFrame:
    """Charges per ad, article, author, reformer and day, split 30 / 40 / 30."""
    author = _money(F.round(F.col("charge") * F.lit(AUTHOR_SHARE).cast("decimal(3,2)"), 6))
    reformer = F.when(
        F.col("reformer_id").isNull(), F.lit(0).cast(MONEY)
    ).otherwise(_money(F.round(F.col("charge") * F.lit(REFORMER_SHARE).cast("decimal(3,2)"), 6)))
    shared = charged.withColumn("charge", _money(_charge())).withColumn("author_share", author).withColumn("reformer_share", reformer)
    platform = _money(F.col("charge") - F.col("author_share") - F.col("reformer_share"))
    return shared.select(
        "ad_id",
        "article_id",
        "author_id",
        "reformer_id",
        "day",
        "impressions",
        "charge",
        platform.alias("platform_share"),
        "author_share",
        "reformer_share",
    )


def advertiser_ledger(charged: DataFrame, openings: DataFrame) -> DataFrame:
    """Daily impressions and charges per advertiser, and the balance after each day."""
    daily = charged.groupBy("advertiser_id", "day").agg(
        F.sum("impressions").alias("impressions"), _money(F.sum(_charge())).alias("charge")
    )
    running = Window.partitionBy("advertiser_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    with_open = daily.join(openings, "advertiser_id", "left")
    balance = _money(F.coalesce(F.col("opening"), F.lit(0).cast(MONEY)) - F.sum("charge").over(running))
    return with_open.select("advertiser_id", "day", "impressions", "charge", balance.alias("balance"))


def budget_alerts(charged: DataFrame, movements: DataFrame, openings: DataFrame) -> DataFrame:
    """Days on which an advertiser's balance falls below zero, with the first hour after which it is.

    ``charged`` holds charges per ``hour_start``. Movements add to the balance once per
    ``movement_id``. A day counts only if it begins with a balance of zero or more. Charges and
    payments are summed per hour first, so a running balance has one row an hour.
    """
    paid = movements.dropDuplicates(["movement_id"]).select(
        "advertiser_id", utc_floor("booked_at", 3600).alias("hour_start"), F.coalesce("amount", F.lit(0)).alias("change")
    )
    changes = charged.select("advertiser_id", "hour_start", (-_charge()).alias("change")).unionByName(paid)
    hourly = changes.groupBy("advertiser_id", "hour_start").agg(F.sum("change").alias("change"))
    running = Window.partitionBy("advertiser_id").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    after = F.coalesce("opening", F.lit(0)) + F.sum("change").over(running)
    balances = hourly.join(openings, "advertiser_id", "left").withColumn("after", after)
    days = balances.groupBy("advertiser_id", utc_day("hour_start").alias("day")).agg(
        F.min_by(F.col("after") - F.col("change"), "hour_start").alias("start"),
        F.min(F.when(F.col("after") < 0, F.struct("hour_start", "after"))).alias("below"),
    )
    return days.where((F.col("start") >= 0) & F.col("below").isNotNull()).select(
        "advertiser_id",
        "day",
        "below.hour_start",
        _money(F.col("start")).alias("day_start_balance"),
        _money(F.col("below.after")).alias("balance"),
    )


def advertiser_openings(members: DataFrame) -> DataFrame:
    return members.where(F.col("role") == "advertiser").select(
        F.col("member_id").alias("advertiser_id"), F.col("balance").alias("opening")
    )


def settle(charged: DataFrame, ads: DataFrame, members: DataFrame) -> DataFrame:
    """Closing balance of every advertiser: opening minus all charges; may go negative."""
    advertisers = (
        ads.select("advertiser_id")
        .unionByName(members.where(F.col("role") == "advertiser").select(F.col("member_id").alias("advertiser_id")))
        .distinct()
    )
    totals = charged.groupBy("advertiser_id").agg(
        F.sum("impressions").alias("impressions"), _money(F.sum(_charge())).alias("charged")
    )
    opening = _money(F.coalesce(F.col("opening"), F.lit(0)))
    charged_total = _money(F.coalesce(F.col("charged"), F.lit(0)))
    return (
        advertisers.join(advertiser_openings(members), "advertiser_id", "left")
        .join(totals, "advertiser_id", "left")
        .select(
            "advertiser_id",
            opening.alias("opening"),
            F.coalesce(F.col("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
            charged_total.alias("charged"),
            _money(opening - charged_total).alias("closing"),
        )
    )


def payouts(shares: DataFrame) -> DataFrame:
    """Total earned per author, per reformer and by the platform."""
    authors = shares.groupBy(F.col("author_id").alias("member_id")).agg(_money(F.sum("author_share")).alias("amount"))
    reformers = (
        shares.where(F.col("reformer_id").isNotNull())
        .groupBy(F.col("reformer_id").alias("member_id"))
        .agg(_money(F.sum("reformer_share")).alias("amount"))
    )
    platform = shares.agg(_money(F.coalesce(F.sum("platform_share"), F.lit(0))).alias("amount")).select(
        F.lit(None).cast("bigint").alias("member_id"), "amount"
    )
    return (
        authors.select(F.lit("author").alias("party"), "member_id", "amount")
        .unionByName(reformers.select(F.lit("reformer").alias("party"), "member_id", "amount"))
        .unionByName(platform.select(F.lit("platform").alias("party"), "member_id", "amount"))
    )


def update_scores(members: DataFrame, events: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Move reformer ability and author rating toward their observed click rate.

    Per member, click rate over the distinct events of their published works. The
    target is the old value scaled by the member's click rate over the mean click rate
    of their role, kept inside the role's range of the attribute; the new value is
    ``(1 - alpha) * old + alpha * target``. Members without impressions keep their value.
    """
    ev = distinct_events(events)
    as_author = ev.select(F.col("author_id").alias("member_id"), F.lit("author").alias("role"), "kind")
    as_reformer = ev.where(F.col("reformer_id").isNotNull()).select(
        F.col("reformer_id").alias("member_id"), F.lit("reformer").alias("role"), "kind"
    )
    perf = (
        as_author.unionByName(as_reformer)
        .groupBy("member_id", "role")
        .agg(
            F.count_if(F.col("kind") == "impression").alias("impressions"),
            F.count_if(F.col("kind") == "click").alias("clicks"),
        )
        .where(F.col("impressions") > 0)
        .withColumn("ctr", F.col("clicks") / F.col("impressions"))
    )
    scored = members.where(F.col("role").isin("author", "reformer")).select(
        "member_id",
        "role",
        F.when(F.col("role") == "author", F.col("rating")).otherwise(F.col("ability")).alias("old_value"),
    )
    role_ctr = perf.groupBy("role").agg(F.avg("ctr").alias("mean_ctr"))
    role_range = scored.groupBy("role").agg(F.min("old_value").alias("lo"), F.max("old_value").alias("hi"))
    joined = scored.join(perf, ["member_id", "role"], "left").join(role_ctr, "role", "left").join(role_range, "role", "left")
    ratio = F.when(F.col("mean_ctr") > 0, F.col("ctr") / F.col("mean_ctr")).otherwise(F.lit(1.0))
    target = F.least(F.greatest(F.col("old_value") * ratio, F.col("lo")), F.col("hi"))
    new_value = F.when(F.col("ctr").isNull() | F.col("old_value").isNull(), F.col("old_value")).otherwise(
        (1 - alpha) * F.col("old_value") + alpha * target
    )
    return joined.select(
        "member_id",
        "role",
        F.when(F.col("role") == "author", F.lit("rating")).otherwise(F.lit("ability")).alias("attribute"),
        "old_value",
        F.coalesce(F.col("impressions"), F.lit(0)).alias("impressions"),
        F.coalesce(F.col("clicks"), F.lit(0)).alias("clicks"),
        "ctr",
        new_value.alias("new_value"),
    )

"""Immutable, time-stamped facts and the views computed from all of them.

Updates and deletes are new facts; the state of a key is decided by event time (``ts``)
alone, ties broken by the larger ``fact_id``, so late-recorded facts take their place
and the result does not depend on recording or reading order. Picking the winner is a
``max`` over a struct, partially aggregated before the shuffle, so members with very
many facts are combined on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlake.functions.time import utc_day
from streamlake.operators.ranking import last_by

PROFILE_ATTRIBUTES = ("readers", "rating", "ability", "achievement", "balance")


def winning_facts(
    facts: DataFrame,
    keys: Sequence[str] = ("entity_id", "attr"),
    as_of: Column | None = None,
    exclude: Column | None = None,
) -> DataFrame:
    """The last fact per key by (ts, fact_id), deletes included.

    ``as_of`` keeps only facts that hold by then; ``exclude`` discards facts (for example
    those of a faulty writer) before the winner is chosen.
    """
    kept = facts
    if as_of is not None:
        kept = kept.where(F.col("ts") <= as_of)
    if exclude is not None:
        kept = kept.where(~exclude)
    return last_by(kept, list(keys), [F.col("ts"), F.col("fact_id")], ["op", "value", "ts", "fact_id"])


def current_state(
    facts: DataFrame,
    keys: Sequence[str] = ("entity_id", "attr"),
    as_of: Column | None = None,
    exclude: Column | None = None,
) -> DataFrame:
    """The value of every key whose last fact is not a delete."""
    won = winning_facts(facts, keys, as_of, exclude)
    return won.where(F.col("op") != "delete").select(*keys, "value", "ts", "fact_id")


def recompute_view(facts: DataFrame, bad: Column, keys: Sequence[str] = ("entity_id", "attr")) -> DataFrame:
    """Repair a view after a faulty writer: drop its facts and recompute from all the rest."""
    return current_state(facts, keys, exclude=bad)


def value_spans(facts: DataFrame, keys: Sequence[str] = ("entity_id", "attr")) -> DataFrame:
    """Every value a key has held, with the span ``[valid_from, valid_to)`` in which it held.

    The next fact of the key ends a span, deletes included; an open span has a null end. Of
    several facts at one instant the largest ``fact_id`` counts. Spans are closed within days
    first and then across them, so a key with very many facts is spread over its days.
    """
    counting = last_by(facts, [*keys, "ts"], [F.col("fact_id")], ["op", "value", "fact_id"]).withColumn("_day", utc_day("ts"))
    days = counting.groupBy(*keys, "_day").agg(F.min("ts").alias("_first"))
    next_day = F.lead("_first").over(Window.partitionBy(*keys).orderBy("_day")).alias("_next_day")
    later = F.lead("ts").over(Window.partitionBy(*keys, "_day").orderBy("ts"))
    spans = counting.withColumn("_next", later).join(days.select(*keys, "_day", next_day), [*keys, "_day"])
    return spans.where(F.col("op") != "delete").select(
        *keys, "value", F.col("ts").alias("valid_from"), F.coalesce("_next", "_next_day").alias("valid_to"), "fact_id"
    )


def writer_impact(facts: DataFrame, bad: Column, keys: Sequence[str] = ("entity_id", "attr")) -> DataFrame:
    """Keys whose current value comes from a bad fact: that fact, and what a repair puts in its place.

    Both winners, over all facts and over the good ones, come from one partially aggregated pass.
    """
    fact = F.struct("ts", "fact_id", "op", "value", F.coalesce(bad, F.lit(False)).alias("bad"))
    won = facts.select(*keys, fact.alias("fact")).groupBy(*keys).agg(
        F.max("fact").alias("shown"), F.max(F.when(~F.col("fact.bad"), F.col("fact"))).alias("good")
    )
    shown = F.col("shown.op") != "delete"
    repaired = F.coalesce(F.col("good.op") != "delete", F.lit(False))
    effect = (
        F.when(~shown & repaired, F.lit("restored"))
        .when(shown & ~repaired, F.lit("removed"))
        .when(shown & repaired & ~F.col("shown.value").eqNullSafe(F.col("good.value")), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return won.where("shown.bad").select(
        *keys,
        F.col("shown.fact_id").alias("bad_fact_id"),
        F.col("shown.ts").alias("bad_since"),
        F.when(shown, F.col("shown.value")).alias("shown_value"),
        F.when(repaired, F.col("good.fact_id")).alias("good_fact_id"),
        F.when(repaired, F.col("good.value")).alias("repaired_value"),
        effect.alias("effect"),
    )


def profile_updates(facts: DataFrame) -> DataFrame:
    """Winning facts pivoted to one row per member, with a presence flag per attribute."""
    won = winning_facts(facts)
    aggs = []
    for attr in PROFILE_ATTRIBUTES:
        is_attr = F.col("attr") == attr
        aggs.append(F.max(is_attr).alias(f"has_{attr}"))
        aggs.append(F.max(F.when(is_attr & (F.col("op") == "upsert"), F.col("value"))).alias(f"new_{attr}"))
    return won.groupBy(F.col("entity_id").alias("member_id")).agg(F.max("ts").alias("updated_at"), *aggs)


def merge_profiles(profiles: DataFrame, updates: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Upsert attribute updates into the profile table keyed by member id.

    Matched rows take each updated attribute (a delete or an empty upsert gives null);
    unmatched rows are kept; updates for unknown members add no row. Merging the same
    updates again changes nothing. ``keep`` names further profile columns to carry along.
    """
    merged = profiles.join(updates.withColumnRenamed("updated_at", "_updated_at"), "member_id", "left")
    casts = {"readers": lambda c: F.round(c, 0).cast("bigint"), "balance": lambda c: F.round(c, 6).cast("decimal(18,6)")}
    cols = [F.col("member_id"), F.col("role")]
    for attr in PROFILE_ATTRIBUTES:
        new = casts.get(attr, lambda c: c)(F.col(f"new_{attr}"))
        cols.append(F.when(F.coalesce(F.col(f"has_{attr}"), F.lit(False)), new).otherwise(F.col(attr)).alias(attr))
    if "updated_at" in profiles.columns:
        cols.append(F.coalesce(F.col("_updated_at"), F.col("updated_at")).alias("updated_at"))
    else:
        cols.append(F.col("_updated_at").alias("updated_at"))
    return merged.select(*cols, *keep)

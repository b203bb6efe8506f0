"""Batch-layer views over the immutable ``fact_log`` and incremental warehouse extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.operators import facts as fx
from streamlake.operators.keyed_table import KeyedTable
from streamlake.operators.warehouse import Warehouse
from streamlake.session import run_folder, use_utc
from streamlake.sources.tables import table

AS_OF = "2026-03-16 00:00:00"
FAULTY_WRITER = "backfill-7"
EXTRACT_CURSOR = "2026-03-16 00:00:00"
PROFILE_BUCKETS = 32

WINNERS_CTE = """
WITH w AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_id, attr ORDER BY ts DESC, fact_id DESC) AS rn FROM facts) WHERE rn = 1)
"""
ENTITY_CURRENT_STATE_SQL = (
    "WITH facts AS (SELECT * FROM fact_log)," + WINNERS_CTE.replace("WITH ", "", 1)
    + "SELECT entity_id, attr, value, ts, fact_id FROM w WHERE op <> 'delete'"
)
ENTITY_STATE_AS_OF_SQL = (
    "WITH facts AS (SELECT * FROM fact_log WHERE ts <= TIMESTAMPTZ '2026-03-16 00:00:00+00'),"
    + WINNERS_CTE.replace("WITH ", "", 1)
    + "SELECT entity_id, attr, value, ts, fact_id FROM w WHERE op <> 'delete'"
)
REPAIRED_ENTITY_VIEW_SQL = (
    "WITH facts AS (SELECT * FROM fact_log WHERE writer <> 'backfill-7'),"
    + WINNERS_CTE.replace("WITH ", "", 1)
    + "SELECT entity_id, attr, value, ts, fact_id FROM w WHERE op <> 'delete'"
)
MEMBER_PROFILE_MERGE_SQL = (
    "WITH facts AS (SELECT * FROM fact_log),"
    + WINNERS_CTE.replace("WITH ", "", 1)
    + """,
p AS (SELECT entity_id AS member_id, max(ts) AS updated_at,
        bool_or(attr = 'readers') AS h_readers, max(CASE WHEN attr = 'readers' AND op = 'upsert' THEN value END) AS v_readers,
        bool_or(attr = 'rating') AS h_rating, max(CASE WHEN attr = 'rating' AND op = 'upsert' THEN value END) AS v_rating,
        bool_or(attr = 'ability') AS h_ability, max(CASE WHEN attr = 'ability' AND op = 'upsert' THEN value END) AS v_ability,
        bool_or(attr = 'achievement') AS h_achievement,
        max(CASE WHEN attr = 'achievement' AND op = 'upsert' THEN value END) AS v_achievement,
        bool_or(attr = 'balance') AS h_balance, max(CASE WHEN attr = 'balance' AND op = 'upsert' THEN value END) AS v_balance
      FROM w GROUP BY entity_id)
SELECT m.member_id, m.role,
  CASE WHEN p.h_readers THEN CAST(round(p.v_readers) AS BIGINT) ELSE m.readers END AS readers,
  CASE WHEN p.h_rating THEN p.v_rating ELSE m.rating END AS rating,
  CASE WHEN p.h_ability THEN p.v_ability ELSE m.ability END AS ability,
  CASE WHEN p.h_achievement THEN p.v_achievement ELSE m.achievement END AS achievement,
  CASE WHEN p.h_balance THEN CAST(round(p.v_balance, 6) AS DECIMAL(18,6)) ELSE m.balance END AS balance,
  p.updated_at
FROM members m LEFT JOIN p USING (member_id)"""
)
INCREMENTAL_EXTRACT_SQL = """
SELECT DISTINCT * FROM car_history WHERE recorded_at > TIMESTAMPTZ '2026-03-16 00:00:00+00'"""

MEMBER_ATTRIBUTE_HISTORY_SQL = """
WITH counting AS (
  SELECT * FROM fact_log QUALIFY row_number() OVER (PARTITION BY entity_id, attr, ts ORDER BY fact_id DESC) = 1)
SELECT entity_id, attr, value, ts AS valid_from, valid_to, fact_id
FROM (SELECT *, lead(ts) OVER (PARTITION BY entity_id, attr ORDER BY ts) AS valid_to FROM counting)
WHERE op <> 'delete'"""
FAULTY_WRITER_IMPACT_SQL = """
WITH a AS (SELECT * FROM fact_log QUALIFY row_number() OVER (PARTITION BY entity_id, attr ORDER BY ts DESC, fact_id DESC) = 1),
g AS (SELECT * FROM fact_log WHERE writer <> 'backfill-7'
      QUALIFY row_number() OVER (PARTITION BY entity_id, attr ORDER BY ts DESC, fact_id DESC) = 1),
r AS (SELECT * FROM g WHERE op <> 'delete')
SELECT a.entity_id, a.attr, a.fact_id AS bad_fact_id, a.ts AS bad_since,
       CASE WHEN a.op <> 'delete' THEN a.value END AS shown_value, r.fact_id AS good_fact_id, r.value AS repaired_value,
       CASE WHEN a.op = 'delete' AND r.fact_id IS NOT NULL THEN 'restored'
            WHEN a.op <> 'delete' AND r.fact_id IS NULL THEN 'removed'
            WHEN a.op <> 'delete' AND a.value IS DISTINCT FROM r.value THEN 'changed' ELSE 'same' END AS effect
FROM a LEFT JOIN r USING (entity_id, attr) WHERE a.writer = 'backfill-7'"""


def _facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    return table(spark, sf_dir, "fact_log")


def entity_current_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current value of every (member, attribute) from the fact log."""
    return fx.current_state(_facts(spark, sf_dir))


def entity_state_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """State of every (member, attribute) as it stood at 2026-03-16 00:00 UTC."""
    return fx.current_state(_facts(spark, sf_dir), as_of=F.to_timestamp(F.lit(AS_OF)))


def repaired_entity_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The view recomputed without the faulty writer's facts, stored in full (overwrite)."""
    view = fx.recompute_view(_facts(spark, sf_dir), F.col("writer") == FAULTY_WRITER)
    path = run_folder(spark, "repaired_entity_view")
    view.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def member_attribute_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every value of every member attribute with the time span it held, to query any past instant."""
    return fx.value_spans(_facts(spark, sf_dir))


def faulty_writer_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Member attributes whose current value came from the faulty writer, with the value after repair."""
    return fx.writer_impact(_facts(spark, sf_dir), F.col("writer") == FAULTY_WRITER)


def member_profile_merge(spark: SparkSession, sf_dir: str, profiles: KeyedTable | None = None) -> DataFrame:
    """Upsert current member attributes from the fact log into the stored profile table and return it.

    Only buckets with a changed profile are rewritten. Without ``profiles``, a new table starts from the members.
    """
    facts = _facts(spark, sf_dir)
    if profiles is None:
        members = table(spark, sf_dir, "members").select(
            "member_id", "role", "readers", "rating", "ability", "achievement", "balance", F.lit(None).cast("timestamp").alias("updated_at")
        )
        profiles = KeyedTable.create(members, run_folder(spark, "member_profiles"), "member_id", PROFILE_BUCKETS)
    stored = profiles.read().withColumn("before", F.struct("*"))
    profiles.replace(fx.merge_profiles(stored, fx.profile_updates(facts), keep=["before"]), "before")
    return profiles.read()


def incremental_extract(spark: SparkSession, sf_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append the car_history rows recorded since the last extraction to the warehouse, and store the new cursor.

    Without a ``warehouse``, a new one starts where the last extraction of the old system ended.
    """
    use_utc(spark)
    if warehouse is None:
        cursor = spark.sql(f"SELECT TIMESTAMP '{EXTRACT_CURSOR}'").first()[0]
        warehouse = Warehouse.create(spark, run_folder(spark, "warehouse"), cursor)
    return warehouse.extract(table(spark, sf_dir, "car_history"), "recorded_at")

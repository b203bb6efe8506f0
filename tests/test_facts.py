import datetime as dt

from pyspark.sql import functions as F

from streamlake.operators import facts as fx

UTC = dt.timezone.utc


def ts(d):
    return dt.datetime(2026, 3, d, tzinfo=UTC)


FACTS = [
    (1, 7, "rating", "upsert", 3.0, ts(2), "profile-api"),
    (2, 7, "rating", "upsert", 4.0, ts(5), "profile-api"),
    (3, 7, "rating", "delete", None, ts(4), "crm-sync"),
    (4, 7, "readers", "upsert", 10.4, ts(3), "profile-api"),
    (5, 7, "readers", "upsert", 12.6, ts(3), "backfill-7"),
    (6, 8, "ability", "delete", None, ts(6), "profile-api"),
    (7, 8, "ability", "upsert", 2.0, ts(1), "profile-api"),
]


def _facts(spark):
    return spark.createDataFrame(FACTS, "fact_id long, entity_id long, attr string, op string, value double, ts timestamp, writer string")


def test_time_order_decides_and_deletes_remove(spark):
    state = {(r.entity_id, r.attr): (r.value, r.fact_id) for r in fx.current_state(_facts(spark)).collect()}
    assert state == {(7, "rating"): (4.0, 2), (7, "readers"): (12.6, 5)}


def test_as_of_and_repair(spark):
    as_of = {(r.entity_id, r.attr): r.fact_id for r in fx.current_state(_facts(spark), as_of=F.lit(ts(4))).collect()}
    assert as_of == {(7, "readers"): 5, (8, "ability"): 7}
    repaired = {r.fact_id for r in fx.recompute_view(_facts(spark), F.col("writer") == "backfill-7").collect()}
    assert repaired == {2, 4}


def test_profile_merge_is_idempotent(spark):
    members = spark.createDataFrame(
        [(7, "author", 1, 1.5, None, None, None), (8, "reformer", None, None, 5.0, 1.0, None), (9, "author", 3, 2.0, None, None, None)],
        "member_id long, role string, readers long, rating double, ability double, achievement double, balance decimal(18,6)",
    )
    updates = fx.profile_updates(_facts(spark))
    once = fx.merge_profiles(members, updates)
    got = {r.member_id: (r.readers, r.rating, r.ability, r.achievement) for r in once.collect()}
    assert got == {7: (13, 4.0, None, None), 8: (None, None, None, 1.0), 9: (3, 2.0, None, None)}
    twice = fx.merge_profiles(once, updates)
    assert sorted(twice.collect()) == sorted(once.collect())


def test_spans_of_values_end_with_the_next_fact(spark):
    spans = {(r.entity_id, r.attr, r.fact_id): (r.value, r.valid_from.day, r.valid_to and r.valid_to.day) for r in fx.value_spans(_facts(spark)).collect()}
    assert spans == {
        (7, "rating", 1): (3.0, 2, 4),
        (7, "rating", 2): (4.0, 5, None),
        (7, "readers", 5): (12.6, 3, None),
        (8, "ability", 7): (2.0, 1, 6),
    }


def test_writer_impact_names_the_value_after_repair(spark):
    facts = [
        (1, 1, "a", "upsert", 1.0, ts(1), "good"), (2, 1, "a", "upsert", 2.0, ts(2), "bad"),
        (3, 2, "a", "upsert", 1.0, ts(1), "good"), (4, 2, "a", "delete", None, ts(2), "bad"),
        (5, 3, "a", "upsert", 1.0, ts(1), "bad"),
        (6, 4, "a", "upsert", None, ts(1), "good"), (7, 4, "a", "upsert", None, ts(1), "bad"),
        (8, 5, "a", "upsert", 1.0, ts(1), "bad"), (9, 5, "a", "upsert", 1.0, ts(2), "good"),
    ]
    rows = spark.createDataFrame(facts, _facts(spark).schema)
    got = {r.entity_id: (r.bad_fact_id, r.good_fact_id, r.effect) for r in fx.writer_impact(rows, F.col("writer") == "bad").collect()}
    assert got == {1: (2, 1, "changed"), 2: (4, 3, "restored"), 3: (5, None, "removed"), 4: (7, 6, "same")}

"""Declared schemas of the raw tables, so streams never infer a schema from data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlake.sources.files import scan_table

SCHEMAS: dict[str, str] = {
    "device_feed": "feed_id bigint, channel string, source string, line string, arrived_at timestamp",
    "device_types": "type string, category string, unit string, max_signal double, added_on date",
    "text_lines": (
        "line_id bigint, doc_id bigint, line_no int, value string, event_time timestamp, arrived_at timestamp"
    ),
    "car_messages": (
        "topic string, kafka_partition int, kafka_offset bigint, msg_key string, msg_value string, "
        "kafka_ts timestamp"
    ),
    "car_brands": "brand string, model_version string, trained_at timestamp",
    "car_history": (
        "vehicle_id bigint, brand string, features array<double>, label string, source string, "
        "confidence double, recorded_at timestamp"
    ),
    "fact_log": (
        "fact_id bigint, entity_id bigint, attr string, op string, value double, ts timestamp, "
        "writer string, recorded_at timestamp"
    ),
    "members": (
        "member_id bigint, role string, display_name string, readers bigint, tags array<string>, "
        "rating double, accepts_ads boolean, allowed_ad_types array<string>, blocked_ads array<bigint>, "
        "blocked_members array<bigint>, ability double, achievement double, balance decimal(18,6), "
        "joined_at timestamp"
    ),
    "account_movements": (
        "movement_id bigint, advertiser_id bigint, kind string, amount decimal(18,6), booked_at timestamp"
    ),
    "ads": (
        "ad_id bigint, advertiser_id bigint, brand string, ad_type string, bid_cpm decimal(18,6), "
        "tags array<string>, min_readers bigint, min_ability double, starts_at timestamp, ends_at timestamp"
    ),
    "claims": (
        "claim_id bigint, article_id bigint, author_id bigint, reformer_id bigint, ad_id bigint, "
        "claimed_at timestamp, submitted_at timestamp"
    ),
    "ad_events": (
        "event_id bigint, ts timestamp, received_at timestamp, ad_id bigint, article_id bigint, "
        "author_id bigint, reformer_id bigint, kind string, reader_id string, device_os string"
    ),
    "episodes": (
        "episode_id bigint, step int, state string, action string, reward double, done boolean, "
        "logged_at timestamp"
    ),
    # ts is stored without a zone; jobs read it as UTC.
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, folder: str, name: str, streaming: bool = False, **options: str) -> DataFrame:
    """Read one raw table with its declared schema, static or as a stream."""
    return scan_table(spark, table_path(folder, name), SCHEMAS.get(name), streaming=streaming, **options)

import datetime as dt

import duckdb

from streamlake.plans.ads import replay_removal_report
from streamlake.streaming.replays import REPLAY_STATE_SQL

HOUR = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_replay_state_and_losses_match_sql(spark):
    # Made-up events: (id, event second, arrival second), with replays, late rows and rows exactly at a mark.
    rows = [(1, 10, 20), (1, 10, 20), (2, 3500, 3590), (3, 7000, 7100), (4, 2899, 7190), (5, 6500, 10900), (6, 2900, 10900),
            (6, 2900, 10900), (7, 10800, 10950), (8, 6400, 14500), (9, 6401, 14500), (10, 14000, 14600), (11, 14100, 25300)]
    at = lambda second: HOUR + dt.timedelta(seconds=second)
    events = spark.createDataFrame([(n, at(ts), at(got)) for n, ts, got in rows], "event_id long, ts timestamp, received_at timestamp")
    got = replay_removal_report(events).orderBy("batch_start").collect()

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute("CREATE TABLE ad_events (event_id BIGINT, ts TIMESTAMPTZ, received_at TIMESTAMPTZ)")
    con.executemany("INSERT INTO ad_events VALUES (?, ?, ?)", [(n, at(ts), at(arrived)) for n, ts, arrived in rows])
    expected = con.execute(REPLAY_STATE_SQL + " ORDER BY batch_start").fetchall()
    assert [tuple(row)[1:] for row in got] == [row[1:] for row in expected]
    assert sum(row.passed + row.dropped for row in got) == 11
    assert any(row.dropped for row in got)
    assert all((row.dropped > 0) == (row.needed_delay_s > 600) for row in got)

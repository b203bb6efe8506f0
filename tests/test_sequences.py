import numpy as np

from streamlake.operators import sequences as sq

LOG_SCHEMA = "episode_id long, step int, state string, action string, reward double, done boolean"


def test_discounted_return_example(spark):
    log = spark.createDataFrame([(1, 0, "s", "a", 1.0, False), (1, 1, "s", "a", 0.0, False), (1, 2, "s", "a", 2.0, True),
                                 (1, 2, "s", "a", 2.0, True)], LOG_SCHEMA)
    row = sq.discounted_returns(log, 0.5).first()
    assert (row.steps, row.total_reward, row.discounted_return, row.terminal) == (3, 3.0, 1.5, True)


def test_transitions_history_and_next_state(spark):
    log = spark.createDataFrame([(1, i, f"s{i}", "a", 0.0, i == 5) for i in range(6)], LOG_SCHEMA)
    rows = {r.step: r for r in sq.transitions(log).collect()}
    assert rows[5].next_state is None and rows[0].next_state == "s1"
    assert rows[4].history == ["s1", "s2", "s3", "s4"]
    assert rows[1].history == ["s0", "s1"]


def test_value_iteration_matches_numpy(spark):
    model = [("A", "go", "B", 1.0, 1.0), ("A", "stay", "A", 1.0, 0.5), ("B", "go", "A", 0.5, 2.0), ("B", "go", "C", 0.5, 0.0)]
    df = spark.createDataFrame(model, "state string, action string, next_state string, p double, mean_reward double")
    q = {(r.state, r.action): r.q for r in sq.value_iteration(df, 0.9, 30).collect()}
    v = {"A": 0.0, "B": 0.0, "C": 0.0}
    for _ in range(30):
        qa = {("A", "go"): 1.0 + 0.9 * v["B"], ("A", "stay"): 0.5 + 0.9 * v["A"],
              ("B", "go"): 0.5 * (2.0 + 0.9 * v["A"]) + 0.5 * (0.0 + 0.9 * v["C"])}
        v = {"A": max(qa[("A", "go")], qa[("A", "stay")]), "B": qa[("B", "go")], "C": 0.0}
    assert all(np.isclose(q[k], qa[k]) for k in qa)
    policy = {r.state: r.action for r in sq.greedy_policy(sq.value_iteration(df, 0.9, 30)).collect()}
    assert policy["A"] == ("go" if qa[("A", "go")] >= qa[("A", "stay")] else "stay")


def test_greedy_ties_go_to_first_action_name(spark):
    q = spark.createDataFrame([("s", "right", 1.0), ("s", "left", 1.0), ("s", "noop", 0.0)], "state string, action string, q double")
    assert sq.greedy_policy(q).first().action == "left"


def test_replay_sample_is_seeded(spark):
    trans = spark.range(20000).selectExpr("id AS episode_id", "0 AS step")
    a = {r.episode_id for r in sq.replay_sample(trans, 0.1, 42).collect()}
    b = {r.episode_id for r in sq.replay_sample(trans, 0.1, 42).collect()}
    assert a == b
    assert abs(len(a) - 2000) < 5 * (0.09 * 20000) ** 0.5


def test_block_windows_match_whole_episode_windows(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rnd = random.Random(2)
    rows = []
    for ep in range(4):
        step = 0
        for _ in range(60):
            step += rnd.choice([1, 1, 1, 2, 7, 13])
            rows.append((ep, step, f"s{rnd.randint(0, 9)}", "a", 1.0, False))
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    got = {(r.episode_id, r.step): (r.next_state, tuple(r.history)) for r in sq.transitions(log, block=8).collect()}
    w = Window.partitionBy("episode_id").orderBy("step")
    brute = log.select(
        "episode_id", "step", F.lead("state").over(w).alias("n"), F.collect_list("state").over(w.rowsBetween(-3, 0)).alias("h")
    )
    expected = {(r.episode_id, r.step): (r.n, tuple(r.h)) for r in brute.collect()}
    assert got == expected


def test_value_iteration_takes_tasks_by_the_size_of_its_model(spark):
    rows = [(f"s{i}", "a", f"s{(i + 1) % 40}", 1.0, 1.0) for i in range(40)]
    model = spark.createDataFrame(rows, "state string, action string, next_state string, p double, mean_reward double")
    q = sq.value_iteration(model, 0.5, 3)
    assert q.rdd.getNumPartitions() == 1
    assert {r.q for r in q.collect()} == {1.75}
    assert {r.q for r in sq.value_iteration(model, 0.5, 3, broadcast_states=10).collect()} == {1.75}

"""Logged decision sequences: transitions, an estimated decision process, values and policies.

The input is a log of ``(episode_id, step, state, action, reward, done)`` rows. Windows run
per episode (ordered by step); everything across episodes is grouping and joins.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlake.operators.ranking import first_by
from streamlake.session import cut_lineage

HISTORY = 4


def distinct_steps(log: DataFrame) -> DataFrame:
    """One row per (episode_id, step); repeated log rows are copies."""
    return log.dropDuplicates(["episode_id", "step"])


# Steps per block when ordering an episode; windows never span more than one block.
STEP_BLOCK = 1024


def transitions(log: DataFrame, history: int = HISTORY, block: int = STEP_BLOCK) -> DataFrame:
    """State, action, reward, next state, terminal flag and the last ``history`` states.

    Windows run within blocks of ``block`` step numbers, so a very long episode is spread
    over tasks. A block's last row takes its next state from the first row of the
    episode's next non-empty block, and the first rows of a block take earlier states
    from the tails of the blocks before it (every non-empty block has at least one state).
    """
    extra = [c for c in ("logged_at",) if c in log.columns]
    steps = distinct_steps(log).withColumn("_blk", F.floor(F.col("step") / block))
    in_block = Window.partitionBy("episode_id", "_blk").orderBy("step")
    local = (
        steps.withColumn("_next_in", F.lead("state").over(in_block))
        .withColumn("_hist_in", F.collect_list("state").over(in_block.rowsBetween(-(history - 1), 0)))
        .withColumn("_rn", F.row_number().over(in_block))
        .withColumn("_last", F.lead("step").over(in_block).isNull())
    )
    tails = local.where("_last").select("episode_id", "_blk", F.col("_hist_in").alias("_tail"))
    firsts = local.where(F.col("_rn") == 1).select("episode_id", "_blk", F.col("state").alias("_first"))
    by_block = Window.partitionBy("episode_id").orderBy("_blk")
    blocks = tails.join(firsts, ["episode_id", "_blk"]).select(
        "episode_id",
        "_blk",
        F.lead("_first").over(by_block).alias("_next_first"),
        F.flatten(F.collect_list("_tail").over(by_block.rowsBetween(-(history - 1), -1))).alias("_before"),
    )
    joined = local.join(blocks, ["episode_id", "_blk"])
    before = F.coalesce(F.col("_before"), F.array().cast("array<string>"))
    need = F.greatest(F.lit(history) - F.size("_hist_in"), F.lit(0))
    earlier = F.slice(before, F.greatest(F.size(before) - need + 1, F.lit(1)), need)
    return joined.select(
        "episode_id",
        "step",
        "state",
        "action",
        "reward",
        F.when(F.col("_last"), F.col("_next_first")).otherwise(F.col("_next_in")).alias("next_state"),
        F.col("done").alias("terminal"),
        F.concat(earlier, F.col("_hist_in")).alias("history"),
        *extra,
    )


def transition_model(trans: DataFrame) -> DataFrame:
    """Transition probabilities and mean rewards per (state, action, next_state)."""
    seen = trans.where(F.col("next_state").isNotNull())
    counts = seen.groupBy("state", "action", "next_state").agg(
        F.count(F.lit(1)).alias("n"), F.avg("reward").alias("mean_reward")
    )
    totals = counts.groupBy("state", "action").agg(F.sum("n").alias("total"))
    return counts.join(totals, ["state", "action"]).select(
        "state", "action", "next_state", "n", (F.col("n") / F.col("total")).alias("p"), "mean_reward"
    )


def discounted_returns(log: DataFrame, gamma: float) -> DataFrame:
    """Steps, total reward, discounted return from the first logged step, and terminal flag."""
    steps = distinct_steps(log)
    firsts = steps.groupBy("episode_id").agg(F.min("step").alias("first_step"))
    return (
        steps.join(firsts, "episode_id")
        .groupBy("episode_id")
        .agg(
            F.count(F.lit(1)).alias("steps"),
            F.sum("reward").alias("total_reward"),
            F.sum(F.col("reward") * F.pow(F.lit(gamma), F.col("step") - F.col("first_step"))).alias("discounted_return"),
            F.max_by("done", "step").alias("terminal"),
        )
    )


def bellman_backup(model: DataFrame, values: DataFrame, gamma: float) -> DataFrame:
    """One round: Q(s,a) = sum over s' of p (r + gamma V(s')), V of unknown states 0."""
    v = values.select(F.col("state").alias("next_state"), F.col("v"))
    return (
        model.join(v, "next_state", "left")
        .groupBy("state", "action")
        .agg(F.sum(F.col("p") * (F.col("mean_reward") + F.lit(gamma) * F.coalesce(F.col("v"), F.lit(0.0)))).alias("q"))
    )


def state_values(q: DataFrame) -> DataFrame:
    return q.groupBy("state").agg(F.max("q").alias("v"))


# Rows of the model that one task backs up in a round.
MODEL_ROWS_PER_TASK = 100_000


def value_iteration(model: DataFrame, gamma: float, rounds: int, broadcast_states: int = 20_000) -> DataFrame:
    """Action values after ``rounds`` Bellman backups from V = 0.

    The model is hash-partitioned by state and cached once, so each round's join with
    the state values and both aggregations run in a single stage without a shuffle.
    It takes as many tasks as its own size needs, not the log's: every task of every round reports to the driver.
    The state values are broadcast when their count is checked to be at most
    ``broadcast_states`` (otherwise shuffle-joined), and cut from their lineage with a
    reliable checkpoint after every round, so a lost executor recomputes at most one round.
    """
    base = cut_lineage(model.select("state", "action", "next_state", "p", "mean_reward"))
    tasks = base.count() // MODEL_ROWS_PER_TASK + 1
    slim = base.repartition(tasks, "state").persist(StorageLevel.MEMORY_AND_DISK)
    values = cut_lineage(slim.select("state").distinct().withColumn("v", F.lit(0.0)))
    small = values.limit(broadcast_states + 1).count() <= broadcast_states

    def backup(v: DataFrame) -> DataFrame:
        return bellman_backup(slim, F.broadcast(v) if small else v, gamma)

    for _ in range(rounds - 1):
        values = cut_lineage(state_values(backup(values)))
    q = cut_lineage(backup(values))
    slim.unpersist()
    return q


def greedy_policy(q: DataFrame) -> DataFrame:
    """Best action per state; ties go to the action name first in string order."""
    return first_by(q, ["state"], [-F.col("q"), F.col("action")], ["action", "q"])


def replay_sample(trans: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each transition independently with probability ``fraction``, fixed by ``seed``.

    The draw is a hash of the seed and the row's key, so it needs no ordering or
    shuffle and the same seed always keeps the same rows.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), "episode_id", "step"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return trans.where(u < F.lit(fraction))


def bellman_targets(trans: DataFrame, q: DataFrame, gamma: float) -> DataFrame:
    """r + gamma max Q(next state); r alone when terminal or the next state has no value."""
    best = state_values(q).select(F.col("state").alias("next_state"), F.col("v").alias("next_v"))
    joined = trans.join(best, "next_state", "left")
    target = F.when(F.col("terminal") | F.col("next_v").isNull(), F.col("reward")).otherwise(
        F.col("reward") + F.lit(gamma) * F.col("next_v")
    )
    return joined.select("episode_id", "step", target.alias("target"))


def evaluate_policy(log: DataFrame, q: DataFrame) -> DataFrame:
    """Episodes, mean episode reward and mean best action value over logged steps."""
    steps = distinct_steps(log)
    per_episode = steps.groupBy("episode_id").agg(F.sum("reward").alias("total"))
    best = state_values(q)
    step_values = steps.join(best, "state", "left").agg(F.avg(F.coalesce(F.col("v"), F.lit(0.0))).alias("mean_max_q"))
    episodes = per_episode.agg(F.count(F.lit(1)).alias("episodes"), F.avg("total").alias("mean_return"))
    return episodes.select("episodes", "mean_return", step_values.scalar().alias("mean_max_q"))

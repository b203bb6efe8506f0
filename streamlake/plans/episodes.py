"""Jobs over the ``episodes`` decision log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.operators import sequences as sq
from streamlake.plans.stored import stored_table
from streamlake.session import use_utc, work_dir
from streamlake.sources.tables import table, table_path

GAMMA = 0.9
ROUNDS = 100
REPLAY_SINCE = "2026-03-23 00:00:00"
REPLAY_FRACTION = 0.1
REPLAY_SEED = 42

STEPS_CTE = """
WITH steps AS (SELECT DISTINCT ON (episode_id, step) * FROM episodes),
trans AS (
  SELECT episode_id, step, state, action, reward,
         lead(state) OVER (PARTITION BY episode_id ORDER BY step) AS next_state, done AS terminal,
         list(state) OVER (PARTITION BY episode_id ORDER BY step ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS history
  FROM steps),
cnt AS (SELECT state, action, next_state, count(*) AS n, avg(reward) AS mean_reward
        FROM trans WHERE next_state IS NOT NULL GROUP BY ALL),
model AS (SELECT state, action, next_state, n, n / sum(n) OVER (PARTITION BY state, action) AS p, mean_reward FROM cnt)
"""
EPISODE_TRANSITIONS_SQL = STEPS_CTE + "SELECT * FROM trans"
TRANSITION_MODEL_SQL = STEPS_CTE + "SELECT * FROM model"
DISCOUNTED_RETURNS_SQL = """
WITH steps AS (SELECT DISTINCT ON (episode_id, step) * FROM episodes),
f AS (SELECT episode_id, min(step) AS s0 FROM steps GROUP BY 1)
SELECT episode_id, count(*) AS steps, sum(reward) AS total_reward,
       sum(reward * pow(0.9, step - s0)) AS discounted_return, arg_max(done, step) AS terminal
FROM steps JOIN f USING (episode_id) GROUP BY episode_id"""


def _value_iteration_sql(rounds: int = ROUNDS, gamma: float = GAMMA) -> str:
    """DuckDB: the Bellman rounds unrolled into one materialized CTE per round."""
    parts = [STEPS_CTE.rstrip() + ",", "v0 AS MATERIALIZED (SELECT DISTINCT state, 0.0::DOUBLE AS v FROM model),"]
    for i in range(1, rounds + 1):
        parts.append(
            f"q{i} AS MATERIALIZED (SELECT m.state, m.action, sum(m.p * (m.mean_reward + {gamma} * coalesce(v.v, 0))) AS q "
            f"FROM model m LEFT JOIN v{i - 1} v ON v.state = m.next_state GROUP BY m.state, m.action),"
        )
        parts.append(f"v{i} AS MATERIALIZED (SELECT state, max(q) AS v FROM q{i} GROUP BY state),")
    parts[-1] = parts[-1].rstrip(",")
    return "\n".join(parts) + "\n"


VALUES_CTE = _value_iteration_sql()
VALUE_ITERATION_SQL = VALUES_CTE + f"SELECT state, action, q FROM q{ROUNDS}"
GREEDY_POLICY_SQL = VALUES_CTE + f"""
SELECT state, action, q FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY q DESC, action) AS r FROM q{ROUNDS}) WHERE r = 1"""
BELLMAN_TARGETS_SQL = VALUES_CTE + f"""
SELECT t.episode_id, t.step,
       CASE WHEN t.terminal OR b.v IS NULL THEN t.reward ELSE t.reward + 0.9 * b.v END AS target
FROM trans t LEFT JOIN (SELECT state, max(q) AS v FROM q{ROUNDS} GROUP BY state) b ON b.state = t.next_state"""
POLICY_EVALUATION_SQL = VALUES_CTE + f"""
SELECT (SELECT count(DISTINCT episode_id) FROM steps) AS episodes,
       (SELECT avg(total) FROM (SELECT episode_id, sum(reward) AS total FROM steps GROUP BY 1)) AS mean_return,
       (SELECT avg(coalesce(b.v, 0)) FROM steps s LEFT JOIN (SELECT state, max(q) AS v FROM q{ROUNDS} GROUP BY state) b
          USING (state)) AS mean_max_q"""


def _log(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    work_dir(spark)
    return table(spark, sf_dir, "episodes")


def _q(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Action values of the estimated process, stored and reused while the log is unchanged."""
    log = _log(spark, sf_dir)
    return stored_table(
        spark,
        "action_values",
        [table_path(sf_dir, "episodes")],
        {"gamma": GAMMA, "rounds": ROUNDS},
        lambda: sq.value_iteration(sq.transition_model(sq.transitions(log)), GAMMA, ROUNDS),
    )


def episode_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transitions with next state, terminal flag and the last four states."""
    return sq.transitions(_log(spark, sf_dir)).drop("logged_at")


def transition_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated transition probabilities and mean rewards."""
    return sq.transition_model(sq.transitions(_log(spark, sf_dir)))


def discounted_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per episode: steps, total reward, discounted return (gamma 0.9), terminal flag."""
    return sq.discounted_returns(_log(spark, sf_dir), GAMMA)


def value_iteration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Action values after 100 Bellman rounds over the estimated model."""
    return _q(spark, sf_dir)


def greedy_policy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Best action per state under the computed action values."""
    return sq.greedy_policy(_q(spark, sf_dir))


def replay_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A seeded 10% sample of the transitions logged since 2026-03-23."""
    trans = sq.transitions(_log(spark, sf_dir))
    recent = trans.where(F.col("logged_at") >= F.to_timestamp(F.lit(REPLAY_SINCE)))
    sample = sq.replay_sample(recent, REPLAY_FRACTION, REPLAY_SEED)
    return sample.select("episode_id", "step", "state", "action", "reward", "next_state", "terminal")


def bellman_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-step targets r + 0.9 max Q(next state) per transition."""
    return sq.bellman_targets(sq.transitions(_log(spark, sf_dir)), _q(spark, sf_dir), GAMMA)


def policy_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean episode score and mean best action value over logged steps."""
    return sq.evaluate_policy(_log(spark, sf_dir), _q(spark, sf_dir))

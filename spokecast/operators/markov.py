"""Per-station Markov chains over a small, zero-indexed state space."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    lead,
    lit,
    max_by,
    posexplode,
    sequence,
    when,
)


def fit_chains(hourly_states: DataFrame, num_states: int) -> DataFrame:
    """Estimate each station's ``transitions`` matrix and return it with its ``last_hour`` and latest ``state``.

    ``hourly_states`` has one ``state`` per ``station`` and ``hour_number``, so the date range bounds each window
    partition. Only consecutive hours count as transitions. A state with no observed outgoing transition is absorbing.
    """
    window = Window.partitionBy("station").orderBy("hour_number")
    has_next_hour = lead("hour_number").over(window) == col("hour_number") + 1
    state_pairs = hourly_states.withColumn(
        "next_state", when(has_next_hour, lead("state").over(window))
    )

    def transition_prob(source: int, target: int) -> Column:
        observed = avg(
            when(col("state") == source, (col("next_state") == target).cast("int"))
        )
        return coalesce(observed, lit(float(source == target)))

    matrix_rows = [
        array(*(transition_prob(source, target) for target in range(num_states)))
        for source in range(num_states)
    ]
    return state_pairs.groupBy("station").agg(
        F.max("hour_number").alias("last_hour"),
        max_by("state", "hour_number").alias("state"),
        array(*matrix_rows).alias("transitions"),
    )


def propagate(chains: DataFrame, num_states: int, horizon_hours: int) -> DataFrame:
    """Forecast state probabilities (``chances``) for each chain and ``hours_ahead`` from 1 to ``horizon_hours``."""

    def append_next_distribution(acc: Column, hour: Column) -> Column:
        prev_probs = acc[hour - 1]
        transitions = col("transitions")
        next_probs = [
            sum(prev_probs[i] * transitions[i][j] for i in range(num_states))
            for j in range(num_states)
        ]
        return array_append(acc, array(*next_probs))

    initial_probs = array(
        *((col("state") == state).cast("double") for state in range(num_states))
    )
    distributions = aggregate(
        sequence(lit(1), lit(horizon_hours)),
        array(initial_probs),
        append_next_distribution,
    )
    return chains.select(
        "*", posexplode(distributions).alias("hours_ahead", "chances")
    ).where("hours_ahead > 0")

"""Expressions that map shortage probabilities to the three risk states and prepare counts for display."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Risk states from lowest to highest, with their French display labels.
STATE_LABELS = {
    "safe": "Tranquille",
    "uncertain": "Incertain",
    "high_risk": "Risque élevé",
}
THRESHOLD_COLUMNS = ("uncertain_threshold", "high_risk_threshold")


def serving_risk_state(
    probability: str,
    lower: str = THRESHOLD_COLUMNS[0],
    upper: str = THRESHOLD_COLUMNS[1],
) -> Column:
    """Return the user-facing risk state. A probability equal to a threshold maps to the higher state."""
    return expr(
        f"CASE WHEN {probability} >= {upper} THEN 'high_risk' "
        f"WHEN {probability} >= {lower} THEN 'uncertain' ELSE 'safe' END"
    )


def calibration_risk_state(
    probability: str,
    lower: str = THRESHOLD_COLUMNS[0],
    upper: str = THRESHOLD_COLUMNS[1],
) -> Column:
    """Return the risk state for calibration reports. A probability equal to a threshold maps to the lower state."""
    return expr(
        f"CASE WHEN {probability} <= {lower} THEN 'safe' "
        f"WHEN {probability} <= {upper} THEN 'uncertain' ELSE 'high_risk' END"
    )


def state_label(state: str) -> Column:
    """Return the French display label for a risk state."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN '{label}'" for name, label in STATE_LABELS.items()
    )
    return expr(f"CASE {state} {when_clauses} END")


def clip_probability(probability: str, epsilon: float) -> Column:
    """Clip the probability to ``[epsilon, 1 - epsilon]`` so that its log loss is finite."""
    return expr(f"least(greatest({probability}, {epsilon}D), {1 - epsilon}D)")


def clip_and_round_count(count: str, capacity: str = "capacity") -> Column:
    """Clip a forecast count to ``[0, capacity]`` and round half up to one decimal place."""
    return expr(f"round(least(greatest({count}, 0D), double({capacity})), 1)")

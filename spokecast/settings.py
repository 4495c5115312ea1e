"""Configuration shared by all jobs."""

import re
from dataclasses import dataclass

# Maps each forecast target column to the short name used in derived column names.
TARGETS = {"available_bikes": "bike", "available_bike_stands": "dock"}


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the tree ensembles.

    Attributes:
        rounds: Maximum number of boosting rounds.
        depth: Maximum tree depth; 7 allows 128 leaves.
        leaf_readings: Minimum number of readings per leaf.
        rate: Boosting learning rate.
        seed: Seed for all random operations.
        validation_days: Number of days at the end of the training split used for early stopping,
            capped at the length of the holdout period. Set to 0 to disable early stopping.
        count_gain: Minimum relative reduction in a count model's validation squared error per tree.
        risk_gain: Minimum relative reduction in a shortage classifier's validation log loss per tree.
    """

    rounds: int = 300
    depth: int = 7
    leaf_readings: int = 20
    rate: float = 0.08
    seed: int = 42
    validation_days: int = 28
    count_gain: float = 0.0001
    risk_gain: float = 0.001

    def __post_init__(self) -> None:
        if self.rounds < 1 or self.validation_days < 0:
            raise ValueError(
                "rounds must be at least 1, and validation_days at least 0"
            )


@dataclass(frozen=True)
class Settings:
    """Configuration for the forecasting service.

    Attributes:
        zone: Time zone of the bike network. Local dates and hours never depend on the session time zone.
        min_days: Minimum number of distinct local dates for a station to be covered (included in training).
        test_days: Length of the holdout period at the end of the history.
        shortage_count: A count of bikes or free docks at or below this threshold is a shortage.
        risk_quantiles: Quantiles of the training probabilities that separate the risk states.
        probability_margin: Probabilities are clipped to [margin, 1 - margin] for evaluation.
        trees: Hyperparameters for the tree models.
        stream_interval: Micro-batch trigger interval, such as "5 minutes". If unset, a stream
            processes the available data and stops.
        files_per_batch: Maximum number of input files per micro-batch; defaults to all available files.
    """

    zone: str = "Europe/Paris"
    min_days: int = 150
    test_days: int = 42
    shortage_count: int = 1
    risk_quantiles: tuple[float, float] = (0.70, 0.90)
    probability_margin: float = 0.001
    trees: TreeSettings = TreeSettings()
    stream_interval: str | None = None
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[\w/:+-]+", self.zone):
            raise ValueError(f"not a time zone name: {self.zone!r}")
        if self.min_days < 1 or self.test_days < 1:
            raise ValueError("min_days and test_days must be at least 1")
        lower, upper = self.risk_quantiles
        if not 0 <= lower <= upper <= 1:
            raise ValueError("risk_quantiles must be two ascending levels within 0..1")


DEFAULTS = Settings()

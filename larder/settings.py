"""User-configurable settings and their defaults."""

from dataclasses import dataclass
from datetime import date

from larder.errors import SettingError

# The maximum waste rate for each unit.
WASTE_CEILINGS = {"percent": 100, "ratio": 1}


def get_waste_ceiling(unit: str) -> int:
    """Return the upper bound to which waste rates in ``unit`` are clipped."""
    if unit not in WASTE_CEILINGS:
        raise SettingError(f"the waste unit must be 'percent' or 'ratio', not {unit!r}")
    return WASTE_CEILINGS[unit]


@dataclass(frozen=True)
class RiskThresholds:
    """Stockout risk thresholds, as multiples of monthly demand.

    Stock below ``warning`` is at risk; otherwise, stock below ``safe`` is at the caution level.
    """

    warning: float = 0.8
    safe: float = 1.2

    def __post_init__(self) -> None:
        if not 0 <= self.warning <= self.safe:
            raise SettingError("the risk thresholds must satisfy 0 <= warning <= safe")


@dataclass(frozen=True)
class ForecastSettings:
    """Settings for demand features, the time-based train/test split and model training.

    The training set covers ``train_share`` of the distinct dates, unless ``train_end`` and
    ``test_start`` are set. ``bins`` is the maximum number of bins that the random forest uses to
    discretize each feature.
    """

    long_lag: int = 3
    train_share: float = 0.8
    train_end: date | None = None
    test_start: date | None = None
    trees: int = 100
    max_depth: int = 10
    seed: int = 42
    bins: int = 32

    def __post_init__(self) -> None:
        if self.long_lag < 2:
            raise SettingError("the longer lag must be at least 2")
        if not 0 < self.train_share < 1:
            raise SettingError("the training share must lie between 0 and 1")
        if (self.train_end is None) != (self.test_start is None):
            raise SettingError("train_end and test_start must be given together")
        if self.train_end is not None and self.train_end >= self.test_start:
            raise SettingError("train_end must precede test_start")

    @property
    def features(self) -> tuple[str, ...]:
        """The feature columns of the demand models."""
        return (
            "actual_meal_cnt",
            "student_cnt",
            "month",
            "day_of_week",
            "is_weekend",
            "lag_1",
            f"lag_{self.long_lag}",
            "rolling_7_mean",
        )


@dataclass(frozen=True)
class TriggerSettings:
    """Trigger and compaction settings for a streaming query.

    By default the query processes all available input in one batch and stops, which suits a
    scheduled job. ``files_per_batch`` splits a backlog into micro-batches, oldest files first. With
    an ``interval`` such as ``"1 minute"``, the query keeps running and polls for new files at that
    interval.

    Each batch adds a directory to the tables it writes; once a table has ``compact_after`` of them,
    they are compacted into one. If unset, the query compacts only its own state, after 32 batches,
    and leaves the store's much larger tables to ``compact_store``.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    compact_after: int | None = None

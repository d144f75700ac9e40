"""Settings for the controller that adapts each link's batch size."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each `Policy` field to a column, either a literal or a per-row value.
Settings = Mapping[str, Column]

# Valid (min, max) range for each setting whose bounds don't depend on another setting.
_SETTING_RANGES = {
    "keep_factor": (0.1, 0.99),
    "grow_step": (1.0, float("inf")),
    "ok_rate": (0.5, 1.0),
    "over_factor": (1.0, float("inf")),
    "under_factor": (0.1, 1.0),
    "speed_alpha": (0.01, 1.0),
    "duration_alpha": (0.01, 1.0),
}


@dataclass(frozen=True)
class Policy:
    """Controller settings. Out-of-range values are clamped on construction.

    Attributes:
        target_seconds: Target duration of a batch. Must be positive.
        min_size: Minimum number of records per batch.
        max_size: Maximum number of records per batch.
        initial_size: Batch size for a link with no history. Defaults to half of `max_size`.
        keep_factor: Fraction of the batch size retained by the smallest decrease.
        grow_step: Records added per increase, before scaling by the time headroom.
        ok_rate: Minimum delivery rate that doesn't count as loss.
        over_factor: A batch is too slow above this multiple of the target.
        under_factor: A batch may grow below this multiple of the target.
        speed_alpha: Weight of the latest probe in the smoothed speed.
        duration_alpha: Weight of the latest transmission in the smoothed time per record.
    """

    target_seconds: float = 5.0
    min_size: int = 1
    max_size: int = 100
    initial_size: int | None = None
    keep_factor: float = 0.9
    grow_step: float = 1.0
    ok_rate: float = 0.98
    over_factor: float = 1.2
    under_factor: float = 0.7
    speed_alpha: float = 0.2
    duration_alpha: float = 0.3

    def __post_init__(self) -> None:
        if not self.target_seconds > 0:
            raise ValueError(
                f"target_seconds must be positive, not {self.target_seconds}"
            )
        min_size = max(self.min_size, 1)
        max_size = max(self.max_size, min_size + 1)
        initial_size = max_size // 2 if self.initial_size is None else self.initial_size
        clamped = {
            "target_seconds": float(self.target_seconds),
            "min_size": min_size,
            "max_size": max_size,
            "initial_size": min(max(initial_size, min_size), max_size),
        }
        for name, (low, high) in _SETTING_RANGES.items():
            clamped[name] = float(min(max(getattr(self, name), low), high))
        for name, value in clamped.items():
            object.__setattr__(self, name, value)

    @classmethod
    def from_settings(cls, settings: Mapping[str, object]) -> Policy:
        """Build a policy from user-supplied settings, using defaults for missing or null values."""
        provided_names = (
            name for name in SETTING_NAMES if settings.get(name) is not None
        )
        return cls(**{name: settings[name] for name in provided_names})

    def as_columns(self) -> Settings:
        """Return the settings as literal columns for use in the controller expressions."""
        return {name: F.lit(value) for name, value in asdict(self).items()}


SETTING_NAMES = tuple(field.name for field in fields(Policy))

# The settings used in production.
DEPLOYED_POLICY = Policy(
    target_seconds=4.0,
    min_size=5,
    max_size=150,
    initial_size=20,
    keep_factor=0.85,
    grow_step=2.0,
    ok_rate=0.95,
    over_factor=1.3,
    under_factor=0.6,
    speed_alpha=0.25,
    duration_alpha=0.35,
)

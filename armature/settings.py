"""Parameters of an experiment run."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ExperimentSettings:
    """Test window, assignment and inference settings.

    Both window bounds are inclusive instants; a bare date means midnight,
    so the default window ends at the first instant of 31 August.  A caller
    who wants the whole last day passes its last instant.
    """

    start: str = "2017-08-01 00:00:00"
    end: str = "2017-08-31 00:00:00"
    seed: int = 7
    arms: tuple[str, ...] = ("A", "B")
    weights: tuple[float, ...] = (0.5, 0.5)
    alpha: float = 0.05
    control: str = "A"
    treatment: str = "B"
    statuses: tuple[str, ...] | None = field(default=None)

    def start_ts(self) -> Column:
        return F.lit(self.start).cast("timestamp_ntz")

    def end_ts(self) -> Column:
        return F.lit(self.end).cast("timestamp_ntz")

    def as_dict(self) -> dict:
        return {
            "start": self.start,
            "end": self.end,
            "seed": self.seed,
            "arms": list(self.arms),
            "weights": list(self.weights),
            "alpha": self.alpha,
            "control": self.control,
            "treatment": self.treatment,
            "statuses": None if self.statuses is None else list(self.statuses),
        }


DEFAULT_SETTINGS = ExperimentSettings()

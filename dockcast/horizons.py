"""The three forecast horizons and the run-time arithmetic they share."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

# Run time used when a job is not given one: 18:04 local on the last history day.
DEFAULT_AS_OF = datetime(2026, 3, 21, 18, 4, 0)


@dataclass(frozen=True)
class Horizon:
    """How far ahead a model forecasts, and the history it learns from.

    ``step_min`` is both the forecast horizon and the spacing of the history
    slots: the model learns "history up to one step ago predicts now" and is
    applied to "history up to now".  ``matured_min`` is the inclusive range of
    forecast ages that count as "issued about one horizon ago" when forecasts
    are compared with actual counts.
    """

    name: str
    step_min: int
    lookback_days: int
    matured_min: tuple[int, int]

    def phase_minutes(self, as_of: datetime) -> tuple[int, ...]:
        """Minutes of the hour whose readings feed this horizon at ``as_of``.

        The minute is rounded to the nearest ten, halves up, so it can be 60,
        which matches no reading.  The 30-minute horizon also keeps the phase of
        ``as_of`` plus 30 minutes.
        """
        first = round_half_up_ten(as_of.minute)
        if self.step_min == 30:
            second = round_half_up_ten((as_of + timedelta(minutes=30)).minute)
            return tuple(sorted({first, second}))
        return (first,)

    def hour_parity(self, as_of: datetime) -> int | None:
        """Parity the reading's hour must share with ``as_of``, if any."""
        return as_of.hour % 2 if self.step_min == 120 else None


H30 = Horizon("thirty", 30, 4, (29, 35))
H60 = Horizon("one", 60, 7, (58, 65))
H120 = Horizon("two", 120, 7, (118, 128))
HORIZONS = (H30, H60, H120)
BY_MINUTES = {h.step_min: h for h in HORIZONS}
BY_NAME = {h.name: h for h in HORIZONS}


def round_half_up_ten(minute: int) -> int:
    """Round a minute to the nearest multiple of ten, halves up (55 -> 60)."""
    return (minute + 5) // 10 * 10


def floor_ten(as_of: datetime) -> datetime:
    """Cut a run time down to its ten-minute slot (18:04:31 -> 18:00:00)."""
    return as_of.replace(minute=as_of.minute - as_of.minute % 10, second=0, microsecond=0)


def cut_to_minute(as_of: datetime) -> datetime:
    return as_of.replace(second=0, microsecond=0)

"""Dates and window lengths used by the purchase-prediction jobs.

Every window is half-open, ``[start, end)``: an action exactly at ``end`` is
outside, one exactly at ``start`` is inside.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Action type codes of the log.
VIEW, PURCHASE, FOLLOW, COMMENT, CART = 1, 2, 3, 4, 5
ACTION_TYPES = (1, 2, 3, 4, 5)
# Types whose purchase ratio is a conversion feature (purchases per view,
# follow, comment and cart add).
CONVERSION_TYPES = (1, 3, 4, 5)

# Trailing lengths in days of the user x sku count windows.
USER_SKU_TRAILING_DAYS = (1, 2, 3, 5, 7, 10, 15, 21, 30)
# Trailing lengths in days of the category and user x category count windows.
CATE_TRAILING_DAYS = (1, 2, 3, 7, 10, 20)
# Look-back of the candidate pairs and length of the label window, in days.
CANDIDATE_DAYS = 20
LABEL_DAYS = 7


def as_date(value) -> dt.date:
    """Accept a ``date``, ``datetime`` or ``'YYYY-MM-DD'`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def shift(day, days: int) -> dt.date:
    return as_date(day) + dt.timedelta(days=days)


@dataclass(frozen=True)
class Calendar:
    """One matrix's dates: features in ``[feature_start, cutoff)``, candidates
    from the ``candidate_days`` before the cutoff, labels in
    ``[cutoff, cutoff + label_days)`` and conversion history from
    ``history_start``."""

    feature_start: dt.date
    cutoff: dt.date
    history_start: dt.date = dt.date(2018, 2, 1)
    candidate_days: int = CANDIDATE_DAYS
    label_days: int = LABEL_DAYS

    @property
    def label_end(self) -> dt.date:
        return shift(self.cutoff, self.label_days)

    @property
    def candidate_start(self) -> dt.date:
        return shift(self.cutoff, -self.candidate_days)

    def later(self, days: int) -> "Calendar":
        """The same calendar moved ``days`` later (the scoring matrix)."""
        return Calendar(shift(self.feature_start, days), shift(self.cutoff, days),
                        self.history_start, self.candidate_days, self.label_days)


# Training matrix: features from 2018-03-01, cutoff 2018-04-09; the scoring
# matrix is the same a week later.
DEFAULT_CALENDAR = Calendar(dt.date(2018, 3, 1), dt.date(2018, 4, 9))
SCORING_CALENDAR = DEFAULT_CALENDAR.later(7)

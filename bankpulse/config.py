"""Run settings shared by every job.

One frozen object carries the reporting time and the window lengths, so a run is
repeatable: no job reads the system clock.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column

from bankpulse.functions.time import date_literal, ts_literal

DEFAULT_AS_OF = dt.datetime(2024, 7, 29, 9, 0, 0)


@dataclass(frozen=True)
class ReportConfig:
    """Reporting time and windows.

    ``as_of`` is the wall-clock time of the run; ``today`` is its date. The login
    ``anchor`` (the date of the latest customer login) is normally derived from the
    data; passing it explicitly turns it into a literal that can be pushed to scans.
    """

    as_of: dt.datetime = DEFAULT_AS_OF
    anchor: dt.date | None = None
    history_days: int = 150
    recent_days: int = 90
    follow_up_days: int = 30
    txn_months_back: int = 6
    txn_max_period: int = 4
    active_days: int = 91
    fee_gl_code: str = "26500"
    fee_serial: int = 3

    @property
    def today(self) -> dt.date:
        return self.as_of.date()

    def as_of_col(self) -> Column:
        return ts_literal(self.as_of)

    def today_col(self) -> Column:
        return date_literal(self.today)

    def yesterday_col(self) -> Column:
        return date_literal(self.today - dt.timedelta(days=1))


DEFAULT_CONFIG = ReportConfig()

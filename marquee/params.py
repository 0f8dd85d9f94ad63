"""Run parameters shared by the jobs.

The defaults describe the reporting period of the booking dataset: bookings
run from October 2024 to April 2026, reports are taken as of 2026-04-30, and
the calendar covers every booking day with room to spare. Pass other values
to report on another period.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class RunParams:
    as_of: dt.date = dt.date(2026, 4, 30)
    calendar_start: dt.date = dt.date(2024, 10, 1)
    calendar_end: dt.date = dt.date(2026, 12, 31)
    # Bronze rows loaded at or after this instant form the "new batch" of the
    # incremental jobs; earlier rows form the state those jobs start from.
    batch_cutoff: dt.datetime = dt.datetime(2026, 1, 1, 0, 0)

    def with_(self, **changes) -> "RunParams":
        return replace(self, **changes)


DEFAULT = RunParams()

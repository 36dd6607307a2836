"""Late data against event-time windows, with allowed lateness.

A window of a stream with bounded disorder fires when the watermark (largest
event time seen minus the tolerated delay) reaches its last instant. With
allowed lateness, a row arriving after that still updates the window, which
fires again with the corrected result, until the watermark passes the last
instant plus the lateness; later rows are rejected by that window. A row that
every one of its windows rejects goes to a separate late output instead of
being lost.

Here the watermark a row meets is computed exactly from arrival order (see
``eventlens.operators.ordering.max_before``), so each (row, window) pair gets
one of three states.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.time import US_PER_MS

ON_TIME, LATE, REJECTED = 0, 1, 2


def window_state(watermark_us: Column, window_end_us: Column, lateness_us: int) -> Column:
    """``ON_TIME``, ``LATE`` (counted; the window fires again) or ``REJECTED``.

    Times are whole milliseconds, so a window's last instant is one millisecond before its end.
    """
    last = window_end_us - F.lit(US_PER_MS)
    return F.when(watermark_us.isNull() | (watermark_us < last), F.lit(ON_TIME)) \
        .when(watermark_us < last + F.lit(lateness_us), F.lit(LATE)) \
        .otherwise(F.lit(REJECTED))

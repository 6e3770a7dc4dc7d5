"""Golden dataset of 18 events with hand-calculated expected metrics."""

from datetime import date

from matinee.schemas import WIRE_EVENT
from tests.support import parse_utc, make_message_value

_EVENTS = """
e01 u1 m1 VIEW_STARTED  2024-03-01T10:00:00+00:00        DESKTOP s1 0
e02 u1 m1 VIEW_PAUSED   2024-03-01T10:02:00+00:00        TV      s1 120
e03 u1 m1 VIEW_RESUMED  2024-03-01T10:03:00+00:00        TV      s1 120
e04 u1 m1 VIEW_FINISHED 2024-03-01T11:01:00+00:00        DESKTOP s1 3600
e05 u2 m2 VIEW_STARTED  2024-03-01T12:00:00+00:00        MOBILE  s2 0
e06 u2 m2 VIEW_FINISHED 2024-03-01T13:00:00+00:00        MOBILE  s2 -
e07 u3 m3 SEARCHED      2024-03-01T14:00:00Z             TABLET  s3 -
e08 u4 m3 VIEW_STARTED  2024-03-01T23:59:59.999999+00:00 TV      s4 0
e09 u1 m1 VIEW_STARTED  2024-03-02T01:30:00+03:00        MOBILE  s5 0
e10 u4 m3 VIEW_FINISHED 2024-03-02T00:20:00+00:00        TV      s4 1200
e11 u1 m1 VIEW_FINISHED 2024-03-02T00:30:00+00:00        MOBILE  s5 7199
e12 u1 m2 VIEW_STARTED  2024-03-02T23:58:00+00:00        DESKTOP s6 0
e13 u1 m2 LIKED         2024-03-03T00:01:00+00:00        DESKTOP s6 180
e14 u1 m2 VIEW_FINISHED 2024-03-03T00:03:00+00:00        DESKTOP s6 300
e15 u2 m1 VIEW_STARTED  2024-03-08T08:00:00+00:00        MOBILE  s7 0
e16 u4 m1 VIEW_STARTED  2024-03-08T09:00:00+00:00        TV      s8 0
e16 u4 m1 VIEW_STARTED  2024-03-08T09:00:00+00:00        TV      s8 0
e17 u3 m2 VIEW_STARTED  2024-03-08T10:00:00+00:00        TABLET  s9 0
"""

# Date, processed events, active users, watch time, conversion, top movies, day-1 and day-7 retention.
METRICS = [
    (date(2024, 3, 1), 9, 4, 3600.0, 0.5, "m1:2 m2:1 m3:1", 1 / 3, 2 / 3),
    (date(2024, 3, 2), 3, 2, 4199.5, 2.0, "m2:1", 0.0, 0.0),
    (date(2024, 3, 3), 2, 1, 300.0, 0.0, "", 0.0, 0.0),
    *((date(2024, 3, day), 0, 0, 0.0, 0.0, "", 0.0, 0.0) for day in (4, 5, 6, 7)),
    (date(2024, 3, 8), 4, 3, 0.0, 0.0, "m1:3 m2:1", 0.0, 0.0),
]


def make_messages(*event_numbers: int) -> list[tuple]:
    """Build message log rows for the given event numbers, or for all events by default."""
    rows = []
    for offset, line in enumerate(_EVENTS.strip().splitlines()):
        *values, progress = line.split()
        fields = dict(
            zip(
                WIRE_EVENT.names,
                [*values, None if progress == "-" else int(progress)],
                strict=True,
            )
        )
        if not event_numbers or int(fields["event_id"][1:]) in event_numbers:
            rows.append(
                (
                    offset,
                    0,
                    parse_utc("2024-03-09"),
                    fields["user_id"],
                    make_message_value(**fields),
                )
            )
    return rows

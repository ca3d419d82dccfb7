"""Default job dates. Jobs use date parameters, not the system clock, so reruns are reproducible."""

from datetime import date, datetime

# Risk models train on trades dated before this cutoff and score those dated on or after it.
SCORE_FROM = date(2023, 11, 1)

# Timestamp of the cutover from the source system to the target.
CUT_OVER = datetime(2023, 11, 30, 12)

# Business date of a run.
AS_OF = date(2024, 1, 16)

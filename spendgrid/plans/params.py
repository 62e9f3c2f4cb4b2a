"""Default parameters of the shipped reports: the close of the reporting period they cover
and the run time stamped on the marts refreshed for it."""

import datetime as dt

DEFAULT_AS_OF = dt.date(2025, 12, 31)
DEFAULT_RUN_TS = dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
# Day at which the repurchase model estimates, so that a whole later quarter can test it.
DEFAULT_CUT_OFF = dt.date(2025, 3, 31)
# Days between transaction date and arrival above which a row counts as late.
DEFAULT_LAG_DAYS = 7
# Monthly purchases from which a member id is reported as high volume.
DEFAULT_MIN_TRANSACTIONS = 500
# Members whose erasure was asked for.
ERASED_MEMBERS = ("H0000000000000001", "H0000000000000003")

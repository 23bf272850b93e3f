"""The run calendar used when a job is called without explicit parameters.

The event history covers March 2026; the scheduled run for it happens on
2026-03-31.  Jobs take every date and clock as an argument, so a production
scheduler passes its own values; these are the defaults for the registered
reports and their reference SQL.
"""

import datetime as dt

UTC = dt.timezone.utc

RUN_DAY = dt.date(2026, 3, 31)                            # computed_date of daily aggregates
RUN_NOW = dt.datetime(2026, 4, 1, 0, 0, tzinfo=UTC)       # run clock of feature tables
HISTORY_FIRST_DAY = dt.date(2026, 3, 1)                   # first day of rebuilt daily snapshots
HISTORY_LAST_DAY = dt.date(2026, 3, 31)                   # last day of rebuilt daily snapshots
REFRESH_TIMES = [dt.datetime(2026, 3, 10, tzinfo=UTC), dt.datetime(2026, 3, 20, tzinfo=UTC),
                 dt.datetime(2026, 3, 31, tzinfo=UTC)]    # interaction-matrix refreshes kept in history
AS_OF = dt.datetime(2026, 3, 25, tzinfo=UTC)              # point in time for as-of queries
REPLAY_FIRST_DAY = dt.date(2026, 3, 8)                    # replayed ingestion days, first
REPLAY_LAST_DAY = dt.date(2026, 3, 14)                    # replayed ingestion days, last
MERGE_CUTOFF = dt.datetime(2026, 3, 20, tzinfo=UTC)       # boundary between kept state and new rows
LAST_WATCH_NOW = dt.datetime(2026, 3, 20, 12, 0, tzinfo=UTC)   # clock of the last-watch state
INTAKE_NOW = dt.datetime(2026, 3, 28, 23, 30, tzinfo=UTC)      # clock of the intake state
CACHE_NOW = dt.datetime(2026, 3, 20, 0, 0, tzinfo=UTC)         # clock of the serving cache
SEED = 42                                                  # split and model seed


def sql_ts(value: dt.datetime) -> str:
    """A UTC instant as a SQL TIMESTAMPTZ literal."""
    return f"TIMESTAMPTZ '{value.astimezone(UTC).strftime('%Y-%m-%d %H:%M:%S')}+00'"


def sql_utc(value: dt.datetime) -> str:
    """A UTC instant as a SQL TIMESTAMP literal holding its UTC wall time (for result columns)."""
    return f"TIMESTAMP '{value.astimezone(UTC).strftime('%Y-%m-%d %H:%M:%S')}'"


def sql_date(value: dt.date) -> str:
    return f"DATE '{value.isoformat()}'"

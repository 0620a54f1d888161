"""Named jobs over a folder of tables, one per published query.

Every job works in UTC: dates, hours and windows are UTC calendar values, so
``job`` pins the session time zone before the job builds its plan.
"""

from __future__ import annotations

import functools

from uvlake.session import apply_runtime_defaults


def job(fn):
    """Mark a ``(spark, tables_dir, ...)`` job: apply the UTC and adaptive settings first."""
    @functools.wraps(fn)
    def run(spark, *args, **kwargs):
        apply_runtime_defaults(spark)
        return fn(spark, *args, **kwargs)
    return run

"""Run independent writes as concurrent Spark jobs.

Several small outputs written one after another leave most executors idle
while each short job starts and finishes.  Submitting them from separate
driver threads lets the scheduler run their tasks side by side; only the
actions are submitted from the driver, no rows pass through it.  Every write
is waited for, and the first failure is raised after all have ended, so no
write is left running behind an error.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

MAX_CONCURRENT_JOBS = 8


def run_all(actions: list[Callable[[], object]], max_concurrent: int = MAX_CONCURRENT_JOBS) -> list[object]:
    """Run every action, up to ``max_concurrent`` at a time; return their results in order."""
    if not actions:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(max_concurrent, len(actions)))) as pool:
        futures = [pool.submit(action) for action in actions]
        errors = [f.exception() for f in futures]
    for error in errors:
        if error is not None:
            raise error
    return [f.result() for f in futures]

"""Bounded retries with exponential backoff and jitter."""

import logging
import random
import time
from collections.abc import Callable
from typing import TypeVar

INITIAL_BACKOFF_SECONDS = 0.1
MAX_BACKOFF_SECONDS = 30.0

Result = TypeVar("Result")

log = logging.getLogger(__name__)


def retry_with_backoff(
    operation: Callable[[], Result],
    max_attempts: int,
    errors: type[Exception] = Exception,
) -> Result:
    """Call ``operation``, retrying on ``errors``. An error from the final attempt propagates.

    The backoff doubles after each failure, with jitter so conflicting writers do not retry in sync.
    """
    backoff_seconds = INITIAL_BACKOFF_SECONDS
    for attempt in range(1, max_attempts):
        try:
            return operation()
        except errors as error:
            log.info("attempt %d of %d failed: %r", attempt, max_attempts, error)
        time.sleep(random.uniform(backoff_seconds / 2, backoff_seconds))
        backoff_seconds = min(2 * backoff_seconds, MAX_BACKOFF_SECONDS)
    return operation()

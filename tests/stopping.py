"""Fault injection for failing a job immediately before or after a commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from tallyhall.sources.files import Location


@contextmanager
def stopped(when: str, commit: int = 1, step: str = "create_with") -> Iterator[None]:
    """Inject a failure ``before`` or ``after`` the nth commit (or other ``step`` call) and assert the block raises it."""
    original_method = getattr(Location, step)
    call_counter = count(1)

    def inject_failure(*args) -> None:
        should_fail = next(call_counter) == commit
        if when == "after" or not should_fail:
            original_method(*args)
        if should_fail:
            raise InterruptedError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Location, step, inject_failure)
        yield

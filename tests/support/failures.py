"""Fault injection for simulating a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def dies_in(
    owner: type, method: str, call: int, after_it_worked: bool = False
) -> Iterator[None]:
    """Inject a failure before or after the ``call``-th call of a method, and expect the block to raise it."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def failing_method(*args, **kwargs):
        if next(call_counter) != call:
            return original_method(*args, **kwargs)
        if after_it_worked:
            original_method(*args, **kwargs)
        raise RuntimeError(FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=FAILURE_MESSAGE
    ):
        patch.setattr(owner, method, failing_method)
        yield

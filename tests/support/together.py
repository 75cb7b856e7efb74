"""Run small jobs concurrently, since Spark query planning dominates their runtime when run sequentially."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def start_concurrently(
    request: pytest.FixtureRequest, run_job: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run_job`` for the ``name`` parameter of each selected test that uses the calling fixture."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_job, name) for name in names}
    pool.shutdown(cancel_futures=True)

"""Run parametrized test cases concurrently, since a single small query uses few cores."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> dict[str, Future]:
    """Call `check` with the parameters of each selected test that uses the requesting fixture.

    Returns completed futures keyed by test name; `result()` re-raises any exception from the call.
    """
    selected = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            test.name: pool.submit(check, **test.callspec.params) for test in selected
        }

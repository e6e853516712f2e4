"""Run parametrized test cases concurrently, since a small Spark job uses only one core."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_THREADS = 6


class ConcurrentJobChecker:
    """Checks all of a test's selected jobs concurrently on first use and caches the results."""

    def __init__(self):
        self._outcomes: dict[pytest.Function, Future] = {}

    def outcome(self, case: pytest.Function, check: Callable):
        """Return ``check(job)`` for the case's ``job`` parameter, re-raising any exception."""
        if case not in self._outcomes:
            with ThreadPoolExecutor(_THREADS) as pool:
                for item in case.session.items:
                    if item.function is case.function and _non_job_params(
                        item
                    ) == _non_job_params(case):
                        self._outcomes[item] = pool.submit(
                            check, item.callspec.params["job"]
                        )
        return self._outcomes.pop(case).result()


def _non_job_params(case: pytest.Function) -> dict:
    return {
        name: value for name, value in case.callspec.params.items() if name != "job"
    }

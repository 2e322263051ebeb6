"""Fault injection: fail a job at its most vulnerable point to verify recovery on restart."""

from collections.abc import Callable


class InjectedFailure(Exception):
    """Raised to fail a job deliberately."""


def fail_on_call(call_number: int) -> Callable[[], None]:
    """Return an `on_written` callback that raises `InjectedFailure` on its nth call (1-based)."""
    call_count = 0

    def maybe_fail() -> None:
        nonlocal call_count
        call_count += 1
        if call_count == call_number:
            raise InjectedFailure(f"stopped after write {call_number}")

    return maybe_fail

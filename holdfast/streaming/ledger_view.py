"""Keep a streaming job's ledger-derived state in sync with the monthly runs."""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import Generic, TypeVar

from pyspark.sql import DataFrame

from holdfast.sources.ledger import Ledger
from holdfast.sources.partitioned import CommitInProgressError

Derived = TypeVar("Derived")

# A commit takes only a few renames, so one still pending after this timeout was interrupted.
READ_TIMEOUT_SECONDS = 60


class LedgerView(Generic[Derived]):
    """Cache the result of ``derive`` on a ledger, recomputing it when the revision changes.

    If given a DataFrame instead of a :class:`Ledger`, the result is never refreshed.
    """

    def __init__(
        self, ledger: Ledger | DataFrame, derive: Callable[[DataFrame], Derived]
    ) -> None:
        self._ledger = ledger
        self._derive = derive
        self._revision = None
        if isinstance(ledger, Ledger):
            self._refresh()
        else:
            self._derived = derive(ledger)

    def current(self) -> Derived:
        """Return the latest result, waiting for a pending commit rather than serving stale data."""
        deadline = time.monotonic() + READ_TIMEOUT_SECONDS
        while isinstance(self._ledger, Ledger):
            try:
                self._refresh()
                break
            except CommitInProgressError:
                if time.monotonic() > deadline:
                    raise
                time.sleep(1)
        return self._derived

    def _refresh(self) -> None:
        revision = self._ledger.revision()
        if revision != self._revision:
            self._derived, self._revision = self._derive(self._ledger.read()), revision

"""A bounded memory of computed values that keeps what is used often."""

from __future__ import annotations

import sys
from collections.abc import Callable

SLOT_BYTES = 100  # what a dictionary needs for an entry besides its key and value


class Memo(dict):
    """``memo[key]`` is ``compute(key)``, computed once while it stays remembered.

    After ``limit`` bytes of new entries the memory starts afresh, taking over
    from the last one only what is asked for again; so it holds at most twice
    the limit, however long the keys are.
    """

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit, self.used, self.older = compute, limit, 0, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self.used += SLOT_BYTES + sys.getsizeof(key) + sys.getsizeof(value)
        if self.used > self.limit:
            self.older = dict(self)
            self.clear()
            self.used = 0
        self[key] = value
        return value

"""Warehouse load history: the multiplier used for each day and whether its load completed."""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from cartlake.functions.times import Day
from cartlake.sources.files import StoragePath

_PENDING, _DONE = ".pending", ".done"


@dataclass(frozen=True)
class LoadLog:
    """A directory with one sequentially numbered file per load. The latest entry for each day takes precedence."""

    folder: StoragePath

    @contextmanager
    def recording(self, days: Collection[Day], multiplier: int) -> Iterator[None]:
        """Log a load of `days` as pending, and mark it done only if the block exits without an error."""
        name = f"load-{len(self.folder.names('load-')):09d}-{uuid4().hex}"
        self.folder.write_text(
            name + _PENDING, json.dumps(dict.fromkeys(days, multiplier))
        )
        yield
        (self.folder / (name + _PENDING)).move_to(self.folder / (name + _DONE))

    def multipliers(self) -> dict[Day, int]:
        """Return the multiplier from the latest load of each day."""
        return {day: multiplier for day, (multiplier, _) in self._latest().items()}

    def unfinished(self) -> set[Day]:
        """Return the days whose latest load did not complete. Their events and states may be inconsistent."""
        return {
            day for day, (_, name) in self._latest().items() if name.endswith(_PENDING)
        }

    def _latest(self) -> dict[Day, tuple[int, str]]:
        entries = (
            (name, json.loads((self.folder / name).read_text()))
            for name in self.folder.names("load-")
        )
        return {
            day: (multiplier, name)
            for name, multipliers in entries
            for day, multiplier in multipliers.items()
        }

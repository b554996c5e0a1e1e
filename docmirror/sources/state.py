"""State file for the sync watermark, the time up to which the mirror is known to be current."""

import json
import logging
from datetime import datetime

from pyspark.sql import SparkSession

from docmirror.functions.times import start_of_day
from docmirror.sources.files import SharedPath
from docmirror.sources.store import Store

log = logging.getLogger(__name__)

WATERMARK_KEY = "last_sync"


class StateFile:
    """A JSON file of the form ``{"last_sync": "<ISO time>"}``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file = SharedPath(spark, path)

    def start_at(self, mark: datetime) -> None:
        """Create the file with ``mark`` as the initial watermark, unless it already exists."""
        if not self._file.exists():
            self._file.create(_serialize_state(mark))

    def load(self, run_time: datetime) -> datetime:
        """Load the saved watermark.

        If the file is missing or corrupt, fall back to the start of the day of ``run_time``.
        The fallback is persisted immediately so that a retry on the next day still starts from it.
        """
        self.start_at(start_of_day(run_time))
        try:
            state = json.loads(self._file.read_bytes())
            return datetime.fromisoformat(state[WATERMARK_KEY]).replace(tzinfo=None)
        except (ValueError, LookupError, TypeError) as exc:
            log.warning(
                "State file %s is damaged (%r); starting at midnight", self.path, exc
            )
            self._file.replace(_serialize_state(start_of_day(run_time)))
            return start_of_day(run_time)

    def save(self, mark: datetime) -> None:
        """Update the watermark atomically."""
        self._file.replace(_serialize_state(mark))


def open_state(
    store: Store, path: str | None = None, mark: datetime | None = None
) -> StateFile:
    """Open the state file at ``path``, or inside ``store`` by default.

    If ``mark`` is given, a missing file is initialized with that watermark.
    """
    state = StateFile(store.spark, path or f"{store.path}/state.json")
    if mark is not None:
        state.start_at(mark)
    return state


def _serialize_state(mark: datetime) -> str:
    return json.dumps({WATERMARK_KEY: mark.isoformat()})

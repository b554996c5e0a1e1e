"""Run a job at a fixed interval until it is stopped."""

import logging
import signal
import time
from collections.abc import Callable
from datetime import timedelta
from threading import Event, Thread

log = logging.getLogger(__name__)


def repeat(run: Callable[[], object], interval: timedelta, stop: Event) -> None:
    """Call ``run`` immediately and then every ``interval``, logging failures and continuing."""
    while not stop.is_set():
        next_run_at = time.monotonic() + interval.total_seconds()
        try:
            run()
        except Exception:
            log.exception("Run failed; the next one will pick up its work")
        stop.wait(max(0.0, next_run_at - time.monotonic()))
    log.info("Stopped")


def repeat_until_signalled(run: Callable[[], object], interval: timedelta) -> None:
    """Repeat ``run`` until SIGTERM or SIGINT, letting the run in progress finish."""
    stop = Event()
    for signum in (signal.SIGTERM, signal.SIGINT):
        signal.signal(signum, lambda *_: stop.set())
    # Signal handlers run in the main thread, so a separate thread must wait on the event.
    worker = Thread(target=repeat, args=(run, interval, stop), name="periodic-run")
    worker.start()
    worker.join()

"""Default job parameters.

Jobs that analyse a snapshot of the shop never read the wall clock, so their results are
reproducible. The timestamps below describe that snapshot and can be overridden for any job.
The live commands, ``sync`` and ``daemon``, do not use them.
"""

from datetime import datetime, timedelta

WATERMARK = datetime(2025, 6, 16)
"""When the document store was last synced."""

RUN_TIME = datetime(2025, 6, 30, 12)
"""When the shop tables were read."""

SYNC_INTERVAL = timedelta(minutes=5)
"""Time from the start of one periodic run to the start of the next."""

BATCH_SIZE = 1000
"""Rows per database fetch and operations per bulk write."""

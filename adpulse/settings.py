"""Defaults shared by the operators, and the shared work folder every job writes under."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Events per count window: each ad's events are cut into tumbling windows of this many.
DEFAULT_WINDOW_SIZE = 300_000
# A window is engaged when its mean score is strictly above this.
DEFAULT_THRESHOLD = 0.05
# Score of a click in both scoring schemes.
CLICK_SCORE = 10
# The bucketed score rounds 0..1 watched fractions to this many steps.
BUCKETS = 5
# Arrival number of a log record: offset * PARTITION_SLOTS + partition (keeps each partition's order).
PARTITION_SLOTS = 65536
# Report time for batch reports when none is given: 2027-01-01 00:00:00 UTC, so reruns agree.
AS_OF_MS = 1_798_761_600_000

# Events that one task should hold at most, for sizing a run.
DEFAULT_SPLIT_ROWS = 1_000_000


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output (``spark.checkpoint.dir``).

    A local session without one gets a new temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adpulse-work-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/adpulse/{purpose}/{uuid.uuid4().hex}"

"""adpulse: video-ad engagement analytics on Spark.

Reads click and watch events from a log topic or archived text files, scores them, cuts each
ad's events into fixed-size count windows, reports the windows whose mean engagement clears a
threshold, and builds, merges and rolls up per-category engagement profiles. Every operator is a
DataFrame -> DataFrame function, so batch tables and Structured Streaming share one code path.
"""

from adpulse.settings import (
    BUCKETS,
    CLICK_SCORE,
    DEFAULT_THRESHOLD,
    DEFAULT_WINDOW_SIZE,
)

__all__ = ["BUCKETS", "CLICK_SCORE", "DEFAULT_THRESHOLD", "DEFAULT_WINDOW_SIZE"]

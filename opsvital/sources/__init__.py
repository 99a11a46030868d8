"""Feed scans, batch unions and the layered table store."""

from opsvital.sources.feeds import FeedMissing, FeedSource, empty_feed, union_batches
from opsvital.sources.store import LAYERS, TableStore, WriteResult, results_frame

__all__ = [
    "LAYERS",
    "FeedMissing",
    "FeedSource",
    "TableStore",
    "WriteResult",
    "empty_feed",
    "results_frame",
    "union_batches",
]

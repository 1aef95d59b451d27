"""Data retention and account erasure for library consortia, on Apache Spark."""

from fallow.settings import Campaign
from fallow.sources.snapshot import Snapshot, open_snapshot

__all__ = ["Campaign", "Snapshot", "open_snapshot"]

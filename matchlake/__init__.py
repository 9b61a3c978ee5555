"""Match analytics on Spark: from saved web pages to clean tables, marts, ratings and models."""

from matchlake.lake import Lake
from matchlake.settings import Settings

__all__ = ["Lake", "Settings"]

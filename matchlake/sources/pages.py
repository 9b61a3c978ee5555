"""Filter and deduplicate stored fetches to the latest usable version of each page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.dedup import latest_per_key

FETCH_ORDER = ("fetched_at", "fetch_id")


def is_usable(text_column: str) -> Column:
    """Return whether a fetch has HTTP status 200 and a non-empty body. Never null."""
    text = F.col(text_column)
    return F.col("http_status").eqNullSafe(200) & text.isNotNull() & (text != "")


def latest_game_pages(fetches: DataFrame) -> DataFrame:
    """Return the latest usable fetch of each game page."""
    return _latest_usable_fetches(fetches, "html")


def latest_listing_pages(fetches: DataFrame, page_kind: str) -> DataFrame:
    """Return the latest usable fetch of each listing page of the given kind."""
    return _latest_usable_fetches(
        fetches.where(F.col("page_kind") == page_kind), "body"
    )


def _latest_usable_fetches(fetches: DataFrame, text_column: str) -> DataFrame:
    usable_fetches = fetches.where(is_usable(text_column)).drop("http_status")
    return latest_per_key(usable_fetches, ["url"], FETCH_ORDER)

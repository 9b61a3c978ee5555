"""Partition values for stored tables.

Values are path-safe and never null, and their cardinality does not grow with the number of games.
Days and weeks use UTC, regardless of the session time zone.
"""

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.functions.cells import is_full_match, parse_unsigned_long
from matchlake.functions.text import game_id, to_string_or_default

_UNKNOWN_PARTITION = "unknown"
_SEASON_PATTERN = "S[0-9]{1,4}"
_SECONDS_PER_DAY = 86_400
_GAMES_PER_BLOCK = 10_000
_NUM_GAME_BLOCKS = 16_384


def to_utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )


def day_partition(moment: Column) -> Column:
    """Return the UTC date of a timestamp as a partition value."""
    return to_utc_date(moment).cast("string")


def week_label(moment: Column) -> Column:
    """Return the Monday that starts a timestamp's UTC week as a partition value."""
    return F.next_day(F.date_sub(to_utc_date(moment), 7), "Mon").cast("string")


def year_partition(date: Column) -> Column:
    """Return the year of a date as a partition value."""
    return to_string_or_default(F.year(date), _UNKNOWN_PARTITION)


def season_label(season: Column) -> Column:
    """Return the partition value: the season if valid, ``unknown`` if null, else its MD5 hash."""
    return (
        F.when(season.isNull(), _UNKNOWN_PARTITION)
        .when(is_full_match(season, _SEASON_PATTERN), season)
        .otherwise(F.md5(season))
    )


def label_of_season(season: str) -> str:
    """Compute ``season_label`` for a Python string, for reading that season's partition."""
    is_valid = re.fullmatch(_SEASON_PATTERN, season)
    return (
        season
        if is_valid
        else hashlib.md5(season.encode(), usedforsecurity=False).hexdigest()
    )


def game_block_partition(game_url: Column) -> Column:
    """Return the partition value for the block of consecutive ids that contains a game.

    The site assigns game ids chronologically, so a batch of new games touches few partitions.
    """
    block = F.floor(parse_unsigned_long(game_id(game_url)) / _GAMES_PER_BLOCK)
    return to_string_or_default(
        F.pmod(block, F.lit(_NUM_GAME_BLOCKS)), _UNKNOWN_PARTITION
    )

"""Column helpers for formatting strings and for parsing and building site URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.functions.cells import parse_unsigned_long

_GAME_PATH = "/game/stats/"


def to_string_or_default(value: Column, default: str) -> Column:
    """Cast the value to a string, replacing null with the default."""
    return F.coalesce(value.cast("string"), F.lit(default))


def format_boolean(condition: Column) -> Column:
    """Format a condition as ``True`` or ``False`` for the raw tables. Null becomes ``False``."""
    return F.when(condition, "True").otherwise("False")


def words(text: Column) -> Column:
    """Split text into tokens on whitespace, including Unicode spaces."""
    return F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0)


def file_safe(text: Column) -> Column:
    """Replace characters that are invalid in file names with underscores."""
    invalid_chars = '\\/*?:"<>|'
    return F.translate(text, invalid_chars, "_" * len(invalid_chars))


def without_punctuation(text: Column) -> Column:
    """Remove everything except letters, numbers, underscores, periods and whitespace."""
    return F.regexp_replace(text, r"(?U)[^\p{L}\p{N}_.\s]", "")


def clock_text(seconds: Column) -> Column:
    """Format a duration, e.g. 1865 seconds as ``31:05``. Minutes do not roll over into hours."""
    formatted = F.format_string(
        "%d:%02d", F.floor(seconds / 60), F.pmod(seconds, F.lit(60))
    )
    return F.when(seconds.isNotNull(), formatted)


def game_id(url: Column) -> Column:
    """Extract the game id from a game or match URL, or return an empty string if it has none."""
    return F.regexp_extract(url, _GAME_PATH + "([0-9]+)/", 1)


def listed_player_id(link: Column) -> Column:
    """Extract the player id from a player list link."""
    return parse_unsigned_long(F.regexp_extract(link, "player-stats/([0-9]+)/", 1))


def linked_player_id(href: Column) -> Column:
    """Extract the player id (the path segment after ``player-stats``) from a game page link."""
    return parse_unsigned_long(
        F.regexp_extract(href, r"(?:\A|/)player-stats/([^/]*)", 1)
    )


def build_game_url(href: Column, site_url: str) -> Column:
    """Convert a relative game link to an absolute URL."""
    return F.concat(F.lit(site_url), F.replace(href, F.lit("..")))


def build_summary_url(href: Column, site_url: str) -> Column:
    """Build a match's absolute summary URL from a link to its summary, preview or first game."""
    trimmed = F.regexp_replace(href, r"(?U)\A\s+|\s+\z", "")
    link = F.regexp_replace(trimmed, "page-(?:game|preview)", "page-summary")
    absolute_url = F.concat(
        F.lit(site_url + _GAME_PATH), F.substring_index(link, _GAME_PATH, -1)
    )
    return F.when(link.startswith("http"), link).otherwise(absolute_url)

"""Parse numbers, dates and booleans from the string columns of the raw tables.

Every parser validates the format before casting, so results are the same with ANSI mode
on and off.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.domain import MISSING

_STRICT_DECIMAL_PATTERN = r"-?[0-9]++(?:\.[0-9]*)?\n?"
_LENIENT_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the regex matches the entire string."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(is_full_match(text, pattern), text.try_cast(data_type))


def is_blank(text: Column) -> Column:
    """Return whether the value is null or one of the source site's missing-value markers."""
    return text.isNull() | text.isin("", "-", MISSING)


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and the string ``None`` with null."""
    return F.when(~text.isin("", MISSING), text)


def strict_int(text: Column) -> Column:
    """Parse a 32-bit integer with an optional minus sign. One trailing newline is allowed."""
    return _cast_if_matches(text, r"-?[0-9]+\n?", "int")


def lenient_int(text: Column, data_type: str = "int") -> Column:
    """Parse an integer, allowing an optional sign and surrounding whitespace."""
    return _cast_if_matches(text, r"\s*[+-]?[0-9]+\s*", data_type)


def parse_unsigned_long(text: Column) -> Column:
    """Parse a digits-only string as a 64-bit integer."""
    return _cast_if_matches(text, "[0-9]+", "bigint")


def strict_decimal(text: Column, data_type: str = "float") -> Column:
    """Parse a plain decimal like ``-3.5`` or ``5.``; reject overflow, ``.5``, ``+1``, ``1e3``."""
    number = text.try_cast(data_type)
    return F.when(
        is_full_match(text, _STRICT_DECIMAL_PATTERN) & (F.abs(number) < math.inf),
        number,
    )


def percent(text: Column) -> Column:
    """Parse a percentage as a fraction: ``54.5%`` and ``54.5`` both become 0.545."""
    return strict_decimal(F.replace(text, F.lit("%")), "double") / 100


def forgiving_number(text: Column) -> Column:
    """Parse a number in any decimal notation, allowing surrounding whitespace.

    A single colon is removed, so ``32:15`` becomes 3215.
    """
    normalized = F.regexp_replace(text, r"\A([^:]*+):([^:]*+)\z", "$1$2")
    number = F.regexp_extract(
        normalized, rf"(?U)\A\s*({_LENIENT_DECIMAL_PATTERN})\s*\z", 1
    )
    return F.nullif(number, F.lit("")).try_cast("double")


def duration_seconds(text: Column) -> Column:
    """Parse ``mm:ss`` or a plain integer as seconds. Anything after a second colon is ignored."""
    parts = F.split(text, ":")
    minutes, seconds = (
        lenient_int(F.get(parts, index)).cast("bigint") for index in (0, 1)
    )
    total_seconds = (minutes * 60 + seconds).try_cast("int")
    return F.when(text.contains(":"), total_seconds).otherwise(lenient_int(text))


def gold_amount(text: Column) -> Column:
    """Parse ``20.3k`` or ``20300``. Thousands are expanded as text to avoid float rounding."""
    integer_part = F.regexp_extract(text, r"-?[0-9]+", 0)
    thousandths = F.rpad(F.regexp_extract(text, r"\.([0-9]*)", 1), 3, "0")
    return F.when(
        is_full_match(text, _STRICT_DECIMAL_PATTERN + "k"),
        F.concat(integer_part, thousandths).try_cast("int"),
    ).otherwise(lenient_int(text))


def flag(text: Column) -> Column:
    """Parse a boolean: true for exactly ``True``, null for a missing value, false otherwise."""
    return null_if_missing(text) == "True"


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def iso_timestamp(text: Column) -> Column:
    """Parse yyyy-MM-ddTHH:mm:ss, with an optional six-digit fraction, as a UTC timestamp."""
    is_well_formed = is_full_match(
        text, _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{6})?"
    )
    return F.when(is_well_formed, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def season_number(season: Column) -> Column:
    """Extract the season number, such as 16 from ``S16``. Return null for any other format."""
    return F.when(
        is_full_match(season, "S[0-9]{1,9}"), F.substring(season, 2, 9).try_cast("int")
    )


def series_score(score: Column) -> Column:
    """Parse a score such as ``2 - 1`` into a struct of ``team1_wins`` and ``team2_wins``.

    A missing or empty part defaults to 0. If either part fails to parse, both are 0.
    """
    parts = F.split(score, "-")
    team1_wins, team2_wins = (
        F.when(part.rlike(r"\S"), lenient_int(part)).otherwise(0)
        for part in (F.get(parts, 0), F.get(parts, 1))
    )
    is_valid = team1_wins.isNotNull() & team2_wins.isNotNull()
    return F.struct(
        F.when(is_valid, team1_wins).otherwise(0).alias("team1_wins"),
        F.when(is_valid, team2_wins).otherwise(0).alias("team2_wins"),
    )


def best_of(score: Column) -> Column:
    """Infer the series length from a score: ``2 - 1`` implies a best of 3."""
    win_counts = F.regexp_extract_all(score, F.lit("[0-9]+"), 0).try_cast(
        "array<bigint>"
    )
    is_score = is_full_match(score, r"(?U)\s*\+?[0-9]+\s*(?:-\s*\+?[0-9]+\s*)++")
    return F.when(is_score, F.try_multiply(F.array_max(win_counts), F.lit(2)) - 1)


def kda_counts(text: Column) -> Column:
    """Parse text like ``2/8/4`` into kills, deaths and assists, or three zeros if malformed.

    The counts remain strings of arbitrary length, with plus signs and leading zeros stripped.
    """
    int_pattern = r"\s*[+-]?[0-9]++\s*"
    normalized = F.regexp_replace(text, r"-(?=0++(?![0-9]))|(?<![0-9])0+(?=[0-9])", "")
    return F.when(
        is_full_match(text, f"(?U){int_pattern}/{int_pattern}/{int_pattern}"),
        F.regexp_extract_all(normalized, F.lit("-?[0-9]+"), 0),
    ).otherwise(F.lit(["0", "0", "0"]))

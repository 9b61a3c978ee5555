"""Ratios and aggregates shared by several models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.domain import WIN

# Floating-point error can put a mean of ratios just below an exact rounding midpoint. Rounding to
# this many decimals first removes that error, regardless of summation order.
_SAFE_PRECISION_DECIMALS = 11


def is_win(result: Column) -> Column:
    """Return whether the result is a win; false for null."""
    return result.eqNullSafe(WIN)


def takedowns() -> Column:
    """Return kills plus assists, as a bigint to avoid overflow."""
    return F.col("kills").cast("bigint") + F.col("assists")


def kda_ratio(kills_and_assists: Column, deaths: Column) -> Column:
    """Return takedowns per death, treating zero deaths as one."""
    return kills_and_assists / F.when(deaths == 0, 1).otherwise(deaths)


def rate(numerator: Column, denominator: Column) -> Column:
    """Return the ratio rounded to three decimals, or null if the denominator is zero or null."""
    return F.round(F.try_divide(numerator, denominator), 3)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean aggregate, ignoring rows with a null value or weight."""
    weighted_sum = F.sum(value.cast("double") * weight)
    return F.try_divide(weighted_sum, F.sum(F.when(value.isNotNull(), weight)))


def win_record_aggs(count_alias: str = "games") -> list[Column]:
    """Return row count, win count and unrounded win rate aggregates of a boolean ``win`` column."""
    row_count, wins = F.count("*"), F.count_if("win")
    return [
        row_count.alias(count_alias),
        wins.alias("wins"),
        (wins / row_count).alias("win_rate"),
    ]


def performance_aggs() -> list[Column]:
    """Return games, wins, win rate and rounded averages for player-game rows with a ``result``."""
    games = F.count("*")
    wins = F.count_if(is_win(F.col("result")))
    mean_kda = F.round(
        F.avg(kda_ratio(takedowns(), F.col("deaths"))), _SAFE_PRECISION_DECIMALS
    )
    return [
        games.alias("games_played"),
        wins.alias("wins"),
        rate(wins, games).alias("win_rate"),
        *(
            F.round(F.avg(stat), 2).alias(f"avg_{stat}")
            for stat in ("kills", "deaths", "assists")
        ),
        F.round(F.avg("cs"), 1).alias("avg_cs"),
        F.round(mean_kda, 2).alias("avg_kda"),
    ]

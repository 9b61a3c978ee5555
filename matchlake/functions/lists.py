"""Helpers for arrays and for the raw tables' serialized lists, such as ``['Ab Cd', "Ef'Gh"]``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.functions.cells import is_full_match

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long lists.
_ITEM_PATTERN = r"""(?s:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_LIST_PATTERN = (
    rf"\s*+\[\s*+(?:{_ITEM_PATTERN}\s*+(?:,\s*+{_ITEM_PATTERN}\s*+)*+)?\]\s*+"
)
_ITEM_CONTENT_PATTERN = r"""(?s)['"]((?<=')(?:[^'\\]++|\\.)*+|(?:[^"\\]++|\\.)*+)['"]"""


def is_malformed_list(text: Column) -> Column:
    """Return whether the text is non-empty and not a valid list of quoted strings."""
    return (text != "") & ~is_full_match(text, _LIST_PATTERN)


def parse_list(text: Column) -> Column:
    """Parse a serialized list into an array of unquoted strings, or null if it is invalid."""
    items = F.regexp_extract_all(text, F.lit(_ITEM_CONTENT_PATTERN), 1)
    unescaped = F.transform(
        items, lambda item: F.regexp_replace(item, r"""\\(['"\\])""", "$1")
    )
    return F.when(
        is_full_match(text, _LIST_PATTERN),
        F.when(text.contains("\\"), unescaped).otherwise(items),
    )


def split_list(text: Column) -> Column:
    """Remove brackets, apostrophes and whitespace, then split on commas.

    The marts use this to parse lists. It accepts any text but is lossy: ``'Ab Cd'`` becomes
    ``AbCd`` and ``"Ef'Gh"`` becomes ``"EfGh"``, including the double quotes.
    """
    return F.split(F.regexp_replace(text, r"[\[\]'\s]+", ""), ",")


def parse_list_lenient(text: Column) -> Column:
    """Parse a list like ``parse_list``, falling back to splitting on commas if it is malformed."""
    stripped = F.regexp_replace(
        text, r"""(?<=\A|,)[\[\]'"\s]++|[\[\]'"\s]++(?=,|\z)""", ""
    )
    return F.coalesce(parse_list(text), F.split(stripped, ","))


def print_list(items: Column) -> Column:
    """Serialize a string array in the format that ``parse_list`` reads. Null becomes ``[]``."""

    def quote_item(item: Column) -> Column:
        escaped = F.replace(item, F.lit("\\"), F.lit("\\\\"))
        double_quoted = F.concat(F.lit('"'), escaped, F.lit('"'))
        single_quoted = F.concat(
            F.lit("'"), F.replace(escaped, F.lit("'"), F.lit("\\'")), F.lit("'")
        )
        return F.when(
            item.contains("'") & ~item.contains('"'), double_quoted
        ).otherwise(single_quoted)

    return F.concat(
        F.lit("["), F.concat_ws(", ", F.transform(items, quote_item)), F.lit("]")
    )


def find_first(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that matches the predicate, or null."""
    return F.get(F.filter(items, predicate), 0)


def find_last(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the last element that matches the predicate, or null."""
    return F.try_element_at(F.filter(items, predicate), F.lit(-1))

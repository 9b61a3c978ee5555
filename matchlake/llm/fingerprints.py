"""Fingerprint texts by closed syncmers (Edgar, 2021), with DataFrame functions only.

A k-mer is a run of k symbols, by default words. It is a closed syncmer if the least of its inner
runs of s symbols is its first or its last. That depends on the k-mer alone, so two texts choose the
same anchors in a passage that they share, whatever surrounds it. About 2 / (k - s + 1) of all
k-mers are chosen, and every shared passage of 2k - s - 1 symbols holds one.

All functions here work within one row and never shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of anything but white space. Thai, Lao and CJK have no spaces, so each character counts.
WORD_PATTERN = r"[^\s\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}]+|\S"
CHARACTER_PATTERN = r"(?s)."


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute a value once for a body that reads it many times, such as inside a lambda."""
    return F.transform(F.array(value), body)[0]


def extract_syncmers(
    text: Column | str, k: int = 8, s: int = 2, symbol: str = WORD_PATTERN
) -> Column:
    """All closed syncmers of a text in order, each with its ``hash`` and its first ``place``.

    ``symbol`` is the pattern of one symbol. A text with symbols but without a syncmer has the one
    anchor of all its symbols at place 0. A null text or one without symbols has none.
    """
    if not 0 < s < k:
        raise ValueError("s must be positive and less than k")
    last = k - s

    def anchor(symbols: Column, place: Column, length: Column | int) -> Column:
        hashed = F.xxhash64(F.slice(symbols, place + 1, length))
        return F.struct(hashed.alias("hash"), place.alias("place"))

    def closed_places(inner: Column) -> Column:
        def if_closed(edge: Column, place: Column) -> Column:
            # Most k-mers fail one of the first comparisons, and the others are then skipped.
            is_least = F.lit(True)
            for step in range(1, last):
                is_least &= edge <= inner[place + step]
            return F.when(is_least, place)

        count = F.size(inner) - last
        firsts = F.slice(inner, 1, count)
        lasts = F.slice(inner, last + 1, count)
        edges = F.zip_with(firsts, lasts, lambda first, other: F.least(first, other))
        return F.array_compact(F.transform(edges, if_closed))

    def anchors(symbols: Column) -> Column:
        size = F.size(symbols)
        inner = F.transform(
            F.sequence(F.lit(0), size - s),
            lambda place: F.xxhash64(
                symbols[place], *(symbols[place + n] for n in range(1, s))
            ),
        )
        chosen = F.transform(
            _let(inner, closed_places), lambda place: anchor(symbols, place, k)
        )
        whole = F.array_repeat(anchor(symbols, F.lit(0), size), F.least(size, F.lit(1)))
        return _let(
            F.when(size >= k, chosen),
            lambda found: F.when(F.array_size(found) > 0, found).otherwise(whole),
        )

    symbols = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(symbol), 0)
    return _let(F.transform(symbols, lambda each: F.xxhash64(each)), anchors)


def compute_fingerprint(
    text: Column | str, k: int = 8, s: int = 2, symbol: str = WORD_PATTERN
) -> Column:
    """The distinct ``syncmers`` of a text, each at its first place, ordered by hash."""

    def first_places(anchors: Column) -> Column:
        return F.filter(
            anchors, lambda each, n: ~each.hash.eqNullSafe(F.get(anchors, n - 1).hash)
        )

    return _let(F.sort_array(extract_syncmers(text, k, s, symbol)), first_places)


def find_aligned_anchors(left: Column, right: Column) -> Column:
    """The anchors that two fingerprints have in matching places, by ``shift`` and ``place``.

    ``place`` is in the left text, and the right text has the anchor ``shift`` symbols later. A
    match counts if another has the same shift, as those of one passage do, or if it has not moved.
    """

    def tagged(anchors: Column, side: int) -> Column:
        def tag(each: Column) -> Column:
            return F.struct(
                each.hash.alias("hash"), F.lit(side), each.place.alias("place")
            )

        return F.transform(anchors, tag)

    def matches(merged: Column) -> Column:
        def with_next(each: Column, n: Column) -> Column:
            other = F.get(merged, n + 1)
            shift = (other.place - each.place).alias("shift")
            return F.when(
                other.hash == each.hash, F.struct(shift, each.place.alias("place"))
            )

        return F.sort_array(F.array_compact(F.transform(merged, with_next)))

    def confirmed(found: Column) -> Column:
        def has_support(each: Column, n: Column) -> Column:
            return each.shift.isin(
                0, F.get(found, n - 1).shift, F.get(found, n + 1).shift
            )

        return F.filter(found, has_support)

    merged = F.sort_array(F.concat(tagged(left, 0), tagged(right, 1)))
    return _let(_let(merged, matches), confirmed)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """The share of two fingerprints' anchors that are aligned, from 0 to 1; 1 if there are none."""

    def jaccard(aligned: Column) -> Column:
        return F.coalesce(
            F.try_divide(aligned, F.size(left) + F.size(right) - aligned), F.lit(1.0)
        )

    return _let(F.size(find_aligned_anchors(left, right)), jaccard)


def format_fingerprint(anchors: Column) -> Column:
    """A fingerprint as ``hash@place`` for each anchor, in hexadecimal and joined by spaces."""
    written = F.transform(
        anchors, lambda a: F.concat_ws("@", F.hex(a.hash), F.hex(a.place))
    )
    return F.array_join(written, " ")

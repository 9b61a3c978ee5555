"""Detect licence notices by n-gram matching and diagonal voting, using only DataFrame functions.

Each word n-gram of a document is joined to an index of template n-grams. A match at document
position ``i`` and template position ``j`` votes for the diagonal (alignment offset) ``i - j``. An
exact copy of a template votes for a single diagonal, while each insertion or deletion shifts later
matches to an adjacent one, so nearby diagonals are merged into spans. Each span is then verified
word by word.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.storage import store

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Include the text hash in the key so that documents with duplicate or null ids stay separate.
_DOCUMENT_KEY = ["doc_id", "text_hash"]


class LicenseTemplate(NamedTuple):
    """Reference text and matching thresholds used to identify a licence.

    ``min_coverage`` is the minimum fraction of template words a span must match. ``max_shift`` is
    the maximum number of words inserted or deleted at any one position. The defaults require an
    exact phrase match.
    """

    label: str
    text: str
    min_coverage: float = 1.0
    max_shift: int = 0


def _make_notice_template(label: str, text: str) -> LicenseTemplate:
    return LicenseTemplate(label, text, min_coverage=0.75, max_shift=6)


# Names of the most common licences.
NAME_TEMPLATES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)
# Additional licence names, followed by the opening text of standard licence notices.
LICENSE_TEMPLATES = (
    *NAME_TEMPLATES,
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    _make_notice_template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    _make_notice_template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    _make_notice_template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    _make_notice_template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    _make_notice_template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)


def _words(text_col: str) -> Column:
    """Lowercase ASCII letters and tokenize into runs of letters, digits and non-ASCII characters."""
    lowercased = F.translate(
        F.coalesce(text_col, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _explode_ngrams(
    df: DataFrame, key_cols: Sequence[str], gram_words: int
) -> DataFrame:
    """Explode ``words`` into one n-gram row per position. An empty array still yields one row."""
    exploded_df = df.select(
        *key_cols, "words", F.posexplode_outer("words").alias("place", "word")
    )
    ngram_cols = [
        F.get("words", F.col("place") + offset) for offset in range(gram_words)
    ]
    return exploded_df.select(
        *key_cols,
        F.size("words").cast("long").alias("n_words"),
        "place",
        F.array(*ngram_cols).alias("gram"),
        F.when(ngram_cols[-1].isNotNull(), F.xxhash64(*ngram_cols)).alias("gram_hash"),
    )


def _find_verified_spans(matches_df: DataFrame, templates: DataFrame) -> DataFrame:
    """Merge n-gram matches into spans and keep those that meet the template's ``min_coverage``."""
    diagonal = (F.col("place") - F.col("template_place")).alias("diagonal")
    diagonals_df = matches_df.groupBy(*_DOCUMENT_KEY, "template", diagonal).agg(
        F.collect_set(F.struct("template_place", "gram")).alias("votes"),
        F.min("place").alias("start"),
        F.max(F.col("place") + F.size("gram")).alias("end"),
    )

    diagonals_df = diagonals_df.join(
        F.broadcast(templates.select("template", "max_shift")), "template"
    )
    diagonal_window = Window.partitionBy(*_DOCUMENT_KEY, "template").orderBy("diagonal")
    is_within_max_shift = F.col("diagonal") - F.lag("diagonal").over(
        diagonal_window
    ) <= F.col("max_shift")
    flagged_df = diagonals_df.withColumn(
        "opens", F.when(is_within_max_shift, 0).otherwise(1)
    )
    with_span_id_df = flagged_df.withColumn(
        "span", F.sum("opens").over(diagonal_window)
    )
    spans_df = with_span_id_df.groupBy(*_DOCUMENT_KEY, "template", "span").agg(
        F.flatten(F.collect_list("votes")).alias("votes"),
        F.min("start").cast("long").alias("start"),
        F.max("end").cast("long").alias("end"),
    )

    def get_verified_positions(vote: Column) -> Column:
        start = vote["template_place"] + 1
        length = F.size(vote["gram"])
        is_equal = F.slice("words", start, length) == vote["gram"]
        return F.when(is_equal, F.sequence(start, start + length - 1)).otherwise(
            F.array()
        )

    verified_count = F.size(
        F.array_distinct(F.flatten(F.transform("votes", get_verified_positions)))
    )
    spans_df = spans_df.join(F.broadcast(templates), "template")
    spans_df = spans_df.withColumn("coverage", verified_count / F.size("words"))
    return spans_df.where("coverage >= min_coverage")


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    gram_words: int = 2,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and verified ``spans`` (sorted by start).

    Each span has ``start`` and ``end`` word offsets (zero-based, end exclusive), the ``template``
    index, its ``label``, and ``coverage``, the fraction of template words matched. Matching ignores
    ASCII case and punctuation. Every template must have at least ``gram_words`` words.

    Rows are deduplicated by id and text; a null id is treated like any other value. Only the
    templates are broadcast. Only n-gram matches and word counts are shuffled, and each group is
    limited to a single document.
    """
    template_structs = (
        F.struct(*map(F.lit, (template_id, *template)))
        for template_id, template in enumerate(templates)
    )
    templates_df = documents.sparkSession.sql("SELECT 1").select(
        F.inline(F.array(*template_structs))
    )
    templates_df = templates_df.toDF("template", *LicenseTemplate._fields).withColumn(
        "words", _words("text")
    )
    if short_template := templates_df.where(F.size("words") < gram_words).first():
        raise ValueError(
            f"the template {short_template['text']!r} has fewer than {gram_words} words"
        )
    index_df = _explode_ngrams(templates_df, ["template"], gram_words)
    index_df = index_df.select(
        "gram_hash", "template", F.col("place").alias("template_place")
    )

    tokenized_df = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), _words("text").alias("words")
    )
    joined_df = _explode_ngrams(tokenized_df, _DOCUMENT_KEY, gram_words).join(
        F.broadcast(index_df), "gram_hash", "left"
    )
    # Also keep each document's first row to carry its word count, so the text is read only once.
    is_first = F.coalesce("place", F.lit(0)) == 0
    is_match = F.col("template").isNotNull()
    filtered_df = store(joined_df.where(is_first | is_match).drop("gram_hash"))

    spans_df = _find_verified_spans(
        filtered_df.where(is_match), templates_df.drop("text")
    )
    span = F.struct("start", "end", "template", "label", "coverage")
    word_counts_df = filtered_df.where(is_first).select(*_DOCUMENT_KEY, "n_words")
    combined_df = word_counts_df.unionByName(
        spans_df.select(*_DOCUMENT_KEY, span.alias("span")), True
    )
    result_df = combined_df.groupBy(*_DOCUMENT_KEY).agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.collect_list("span")).alias("spans"),
    )
    return result_df.drop("text_hash")

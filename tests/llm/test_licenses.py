import random

import pytest

from matchlake.llm.licenses import LICENSE_TEMPLATES, LicenseTemplate, scan_licenses
from tests.llm.support import documents, prose, with_clashing_columns

MIT_NOTICE = next(t.text for t in LICENSE_TEMPLATES if t.label == "mit" and t.max_shift)


def scan(df, **options) -> list[tuple]:
    results = scan_licenses(df, **options).collect()
    return sorted(
        (
            (
                row.doc_id,
                row.n_words,
                [(s.label, s.start, s.end, s.coverage) for s in row.spans],
            )
            for row in results
        ),
        key=repr,
    )


def test_exact_phrase_spans_match_brute_force_search(spark):
    rng = random.Random(1)
    phrases = ["a b", "a a", "a b a b", "b c a"]
    texts = [rng.choices("abc", k=rng.randrange(40)) for _ in range(60)]
    templates = [LicenseTemplate(phrase, phrase) for phrase in phrases]
    results = scan(
        documents(spark, enumerate(map(" ".join, texts))), templates=templates
    )
    assert len(results) == len(texts)
    for doc_id, n_words, spans in results:
        text = texts[doc_id]
        assert n_words == len(text)
        assert sorted(spans) == sorted(
            (phrase, start, start + len(phrase.split()), 1.0)
            for phrase in phrases
            for start in range(len(text))
            if text[start : start + len(phrase.split())] == phrase.split()
        )


def test_edited_notice_matches_as_one_span_across_adjacent_diagonals(spark):
    edited = MIT_NOTICE.replace("any person", "any natural or legal person")
    edited = edited.replace("associated documentation ", "")
    truncated = " ".join(MIT_NOTICE.split()[:14])
    with_gap = MIT_NOTICE.replace("of this", "of " + "filler " * 30 + "this")
    duplicated = f"{MIT_NOTICE}\n{MIT_NOTICE}"
    texts = ["Intro: " + edited, truncated, with_gap, duplicated]
    assert [row[2] for row in scan(documents(spark, enumerate(texts)))] == [
        [("mit", 1, 31, 27 / 29)],
        [],
        [],
        [("mit", 0, 29, 1.0), ("mit", 29, 58, 1.0)],
    ]


def test_handles_edge_case_documents(spark):
    long_text = prose(random.Random(2), 200_000) + " MIT\n\tLicense"
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "...CC-BY"),
        (3, "...CC-BY"),
        (3, "other"),
        (None, "cc by"),
    ]
    # Case folding is ASCII-only, and non-ASCII letters count as word characters.
    edge_cases += [(4, "mıt license, émit license, MİT license"), (5, long_text)]
    assert scan(with_clashing_columns(documents(spark, edge_cases))) == [
        (1, 0, []),
        (2, 0, []),
        (3, 1, []),
        (3, 2, [("cc-by", 0, 2, 1.0)]),
        (4, 6, []),
        (5, 200_002, [("mit", 200_000, 200_002, 1.0)]),
        (None, 2, [("cc-by", 0, 2, 1.0)]),
    ]
    assert scan(documents(spark, [])) == []


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="fewer than 2 words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("short", "Unlicense")])

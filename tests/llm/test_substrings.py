import random

import pytest

from matchlake.llm.substrings import remove_repeats
from tests.llm.support import documents, with_clashing_columns, words
from tests.support import rows


def expected_retained_words(
    texts: list[tuple[int, list[str]]], width: int
) -> list[tuple[int, list[str]]]:
    first_doc_by_window = {}
    for doc_id, text in sorted(texts):
        for start in range(len(text) - width + 1):
            first_doc_by_window.setdefault(tuple(text[start : start + width]), doc_id)
    retained = []
    for doc_id, text in texts:
        removed = {
            pos
            for start in range(len(text) - width + 1)
            if first_doc_by_window[tuple(text[start : start + width])] < doc_id
            for pos in range(start, start + width)
        }
        retained.append(
            (doc_id, [word for pos, word in enumerate(text) if pos not in removed])
        )
    return sorted(retained)


@pytest.mark.parametrize(("width", "alphabet"), [(1, 400), (7, 3), (10, 2)])
def test_remove_repeats_matches_brute_force(spark, many_partitions, width, alphabet):
    rng = random.Random(width)
    vocabulary = words(rng, alphabet)
    texts = [
        (rng.randrange(-40, 40), rng.choices(vocabulary, k=rng.randrange(45)))
        for _ in range(80)
    ]
    docs_df = documents(spark, [(doc_id, " ".join(text)) for doc_id, text in texts])
    actual = rows(
        remove_repeats(docs_df, width, shard_bytes=3_000), "doc_id", "text", "n_removed"
    )
    expected = expected_retained_words(texts, width)
    assert sorted((doc_id, text.split()) for doc_id, text, _ in actual) == expected
    removed_count = sum(len(text) for _, text in texts) - sum(
        len(text) for _, text in expected
    )
    assert sum(row[2] for row in actual) == removed_count > 0


def test_fifty_word_threshold_applies_at_every_alignment(spark):
    rng = random.Random(1)
    texts, expected = [], []
    for offset in range(26):
        for length in (49, 50, 133):
            passage = words(rng, length)
            first_doc_id = len(texts)
            # The first document containing the passage's block overlaps by less than the threshold.
            texts += [words(rng, offset) + passage[:48] + words(rng, 30)]
            texts += [
                words(rng, offset) + passage + words(rng, 3),
                words(rng, 7) + passage,
            ]
            expected += [[], [], [(7, length, first_doc_id + 1)] * (length >= 50)]
    result = remove_repeats(
        documents(spark, enumerate(map(" ".join, texts))), shard_bytes=20_000
    )
    assert [
        list(map(tuple, row.repeats)) for row in result.orderBy("doc_id").collect()
    ] == expected


def test_preserves_whitespace_outside_removed_spans(spark):
    texts = ["a b c", " x\n\ny  a\tb c \n z ", "\ta b c\n\nrest ", "lead\n a b c\n"]
    texts += [" a b c ", "A b c"]
    result = remove_repeats(documents(spark, enumerate(texts)), 3)
    assert [text for _, text in rows(result, "doc_id", "text")] == [
        "a b c",
        " x\n\ny \n z ",
        "rest ",
        "lead\n",
        "",
        "A b c",
    ]


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    passage, other_passage, long_text = (
        " ".join(words(rng, count)) for count in (60, 60, 300_000)
    )
    edge_cases = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, None),
        (3, ""),
        (4, passage),
    ]
    edge_cases += [(None, other_passage), (5, long_text), (6, f"{long_text} end")]
    docs_df = with_clashing_columns(documents(spark, edge_cases))
    result = remove_repeats(docs_df)
    assert sorted(result.columns) == sorted(docs_df.columns)
    assert rows(result, "doc_id", "n_words", "n_removed", "text", "shard") == [
        (*row, "my shard")
        for row in [
            *sorted([(None, 60, 0, passage), (None, 60, 0, other_passage)]),
            *[(1, 60, 0, passage)] * 2,
            (2, 0, 0, None),
            (3, 0, 0, ""),
            (4, 60, 60, ""),
            (5, 300_000, 0, long_text),
            (6, 300_001, 300_000, "end"),
        ]
    ]


@pytest.mark.parametrize("texts", [[], [None, " "]], ids=["no rows", "no words"])
def test_empty_or_blank_input_is_unchanged(spark, texts):
    result = remove_repeats(documents(spark, enumerate(texts)))
    assert rows(result, "doc_id", "text") == list(enumerate(texts))

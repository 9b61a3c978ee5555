import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm import arrays
from matchlake.llm.words import WordIndex

TEXTS = st.lists(st.none() | st.text("ab \t\n\x0b\x00é 战", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_and_shingle_hashes_match_iff_values_are_equal(texts):
    index = WordIndex(pa.array(["sliced away", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    tokens = [
        index.data[a:b].tobytes().decode() for a, b in zip(index.starts, index.ends)
    ]
    assert tokens == sum(expected, [])
    assert index.counts.tolist() == list(map(len, expected))

    shingles = [
        tuple(doc[n : n + 3]) for doc in expected for n in range(max(len(doc) - 2, 1))
    ]
    for values, hashes in ((tokens, index.hashes()), (shingles, index.shingles(3)[1])):
        assert (
            len(set(values))
            == len(set(hashes))
            == len(set(zip(values, hashes, strict=True)))
        )


def test_long_word_hashes_depend_on_chunk_order():
    texts = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "b" * 8 + "a" * 8 + "c" * 8,
    ]
    assert len(set(WordIndex(pa.array(texts)).hashes())) == 3


def test_slices_cover_all_texts_without_splitting_them(monkeypatch):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 4)
    texts = pa.array(["ab", None, "cdefghijk", "", "l"])
    assert [
        texts[row_slice].to_pylist() for row_slice in arrays.iter_slices(texts)
    ] == [
        ["ab", None, "cdefghijk"],
        ["", "l"],
    ]

import json
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from matchlake.llm.bpe import BytePairCodec, PrefixEncoder
from tests.llm.support import prose
from tests.support import evaluate

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
_TEXT_FRAGMENTS = [
    *"aeinst'.,1 2  \t\n\r\x00\x1c\x85  　​Σİǅßé战😀",
    *(
        "é",
        "'s",
        "'LL",
        "the ",
        "ing",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|end",
    ),
]


def edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(600)
    ]
    texts += [
        "".join(chr(rng.randrange(0xD800)) for _ in range(30)) for _ in range(100)
    ]
    return [None, "", " ", "a" * 20_001, prose(rng, 30_000), *texts, *texts[:5]]


def reference_bpe(word: str, merges: list[list[str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index(tokens[i : i + 2]), i)
        for i in range(len(tokens))
        if tokens[i : i + 2] in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = ["".join(tokens[i : i + 2])]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_prefix_encoder_matches_reference_bpe_on_random_merges(seed):
    rng = random.Random(seed)
    tokens, merges = ["a", "b"], []
    while len(merges) < 25:
        merge = rng.choices(tokens, k=2)
        if "".join(merge) not in tokens and len("".join(merge)) < 9:
            merges.append(merge)
            tokens.append("".join(merge))
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    encoder = PrefixEncoder({"vocab": vocabulary, "merges": merges})
    for _ in range(200):
        word = "".join(rng.choices("aab", k=rng.randint(1, 24)))
        assert [tokens[token_id] for token_id in encoder.encode(word)] == reference_bpe(
            word, merges
        )


@pytest.mark.parametrize("name", FILES)
def test_encode_and_decode_match_tokenizers_library(spark, tokenizer_dir, name):
    reference = Tokenizer.from_file(str(tokenizer_dir / name))
    codec = BytePairCodec(spark, tokenizer_dir / name)
    texts = edge_case_texts()
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert evaluate(spark, codec.encode, texts) == expected

    assert evaluate(spark, codec.round_trip, texts[5:50]) == [
        {"ids": ids, "decoded": reference.decode(ids, False)} for ids in expected[5:50]
    ]

    # Truncated sequences may end in the middle of a multi-byte character.
    sequences = expected + [ids[: len(ids) // 2] for ids in expected]
    decoded = evaluate(spark, codec.decode, sequences, pa.list_(pa.int32()))
    assert decoded == [
        reference.decode(ids, skip_special_tokens=False) for ids in sequences
    ]


def test_handles_invalid_ids_and_empty_input(spark, tokenizer_dir):
    codec = BytePairCodec(spark, tokenizer_dir / FILES[0])
    sequences = [None, [], [0, None, -1, 10**6, 1]]
    assert evaluate(spark, codec.decode, sequences, pa.list_(pa.int32())) == [
        None,
        "",
        '! "',
    ]
    assert evaluate(spark, lambda text: codec.decode(codec.encode(text)), []) == []


def test_rejects_tokenizer_that_merges_across_word_boundaries(
    spark, tokenizer_dir, tmp_path
):
    config = json.loads((tokenizer_dir / FILES[1]).read_text("utf-8"))
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="independently"):
        BytePairCodec(spark, tmp_path / "changed.json")

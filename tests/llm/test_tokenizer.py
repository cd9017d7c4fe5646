"""Tests that the caching encoder exactly matches the tokenizer library's output on unsplit texts."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_TEXTS, random_text
from wagelens.llm import tokenizer
from wagelens.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY

PARTS = [
    *"aZ1.,'! \n\t\r\x1f\x7féΣ中😀\u0301\xa0\x85\u2003\u2028\u3000\u200b",
    " ",
    " ",
    "'s",
    " the",
    "<|endoftext|>",
]


def assert_matches_reference_tokenizer(encoder, ref_tokenizer, texts):
    tokens = encoder.encode(pa.array(["skipped", *texts])[1:])
    char_offset = 0
    for text, start, end in zip(texts, tokens.bounds, tokens.bounds[1:]):
        expected = ref_tokenizer.encode(text, add_special_tokens=False)
        assert tokens.ids[start:end].tolist() == expected.ids, repr(text)
        assert (
            list(
                zip(
                    tokens.starts[start:end] - char_offset,
                    tokens.ends[start:end] - char_offset,
                )
            )
            == expected.offsets
        )
        char_offset += len(text)


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_splitting_and_cache_eviction_preserve_ids_and_spans(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "MEMO_BYTES", 20_000)
    tokenizer_json = Path(tokenizer.vocabulary_file(name)).read_text(encoding="utf-8")
    rng = random.Random(1)
    encoder = tokenizer.Encoder(tokenizer_json, with_spans=True)
    ref_tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.cuts_texts
    for batch in range(6):
        fuzz_texts = [
            "".join(rng.choices(PARTS, k=rng.randrange(25))) for _ in range(400)
        ]
        assert_matches_reference_tokenizer(
            encoder,
            ref_tokenizer,
            [*EDGE_CASE_TEXTS[1:], random_text(batch, 500), *fuzz_texts],
        )
    assert_matches_reference_tokenizer(encoder, ref_tokenizer, ["", ""])


def test_context_dependent_tokenizer_disables_splitting():
    ref_tokenizer = Tokenizer.from_file(tokenizer.vocabulary_file(BYTE_VOCABULARY))
    ref_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = tokenizer.Encoder(ref_tokenizer.to_str(), with_spans=True)
    assert not encoder.cuts_texts
    assert_matches_reference_tokenizer(
        encoder, ref_tokenizer, ["one, two.", "", random_text(1, 50)]
    )

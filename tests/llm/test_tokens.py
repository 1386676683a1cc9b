import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stocktake.llm import tokens
from stocktake.llm.tokens import Encoder
from tests.llm.corpus import read_sample_rows, token_ids

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXT_FRAGMENTS = [
    *"aBsté.,'1 \n\t\r\x1c\x85\xa0 　́İΣßÉ×😀漢",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "\x00",
]


@pytest.fixture(scope="module", params=VOCABULARIES)
def named_encoder(request):
    return request.param, Encoder.from_file(request.param, end_id=7)


def _encode(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=5).map("".join),
        min_size=1,
    )
)
def test_ids_match_reference_tokenizer_on_edge_case_text(named_encoder, texts):
    vocabulary, encoder = named_encoder
    assert _encode(encoder, texts) == [token_ids(vocabulary, text, 7) for text in texts]


def test_ids_match_reference_tokenizer_after_cache_overflow(
    named_encoder, small_data, monkeypatch
):
    vocabulary, encoder = named_encoder
    monkeypatch.setattr(tokens, "MEMO_BYTES", 20_000)
    monkeypatch.setattr(tokens, "ENCODE_BYTES", 50_000)
    texts = [text for _, text, _ in read_sample_rows(small_data)]
    assert _encode(encoder, texts) == [token_ids(vocabulary, text, 7) for text in texts]


def test_context_dependent_tokenizer_encodes_unsplit_text():
    definition = json.loads(Encoder.from_file(VOCABULARIES[0], end_id=0).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    text = "One word, then.\nmore"
    modified_json = json.dumps(definition)
    assert _encode(Encoder(modified_json, 0), [text]) == [
        [*Tokenizer.from_str(modified_json).encode(text).ids, 0]
    ]


def test_latin_characters_match_reference_tokenizer_at_any_word_position(named_encoder):
    vocabulary, encoder = named_encoder
    texts = [
        f"{char}ab x{char}{char}y Word{char} {char}" for char in map(chr, range(0x180))
    ]
    assert _encode(encoder, texts) == [token_ids(vocabulary, text, 7) for text in texts]

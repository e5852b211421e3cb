"""Tests for Simple-8b encoding, the tokenizer's word cache, and token files."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallystar.llm import simple8b
from tallystar.llm.token_files import read_tokens, write_tokens
from tallystar.llm.tokenizing import TextEncoder
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    tokenizer_path,
    with_clashing_columns,
)
from tests.support import to_multiset

TEXT_FRAGMENTS = [
    *"aZΣİé'.7 \n\u00a0\u2003\x1c\x00\u0301\u0338=🧰",
    "'s",
    "'LL",
    "<|",
    "|>",
    "endoftext",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "J\u030c", "I\u0307", "W\u030a"]
run_strategy = st.tuples(st.integers(0, 64), st.integers(0, 1500))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    path = tokenizer_path(request.param)
    return TextEncoder(path), Tokenizer.from_file(path)


@given(st.lists(run_strategy, max_size=5), st.integers(0, 4000), st.integers(0, 4000))
def test_simple8b_round_trips_full_arrays_and_slices(widths_and_counts, start, stop):
    rng = np.random.default_rng(0)
    runs = (
        rng.integers(2**bits, size=n, dtype=np.uint64) for bits, n in widths_and_counts
    )
    values = np.concatenate([np.empty(0, np.uint64), *runs])
    encoded = simple8b.encode(values)
    assert simple8b.decode(encoded).tolist() == values.tolist()
    assert simple8b.decode(encoded, start, stop).tolist() == values[start:stop].tolist()


def test_simple8b_packs_selector_in_high_bits_and_first_value_in_low_bits():
    word = int.from_bytes(
        simple8b.encode(np.array([0, 1, 2], np.uint32) + 2**16)[-8:], "little"
    )
    assert word == 13 << 60 | sum((2**16 + 1 + n) << 20 * n for n in range(3))


def test_simple8b_outliers_do_not_increase_bit_width_of_adjacent_values():
    values = np.full(60_000, 2, np.uint32)
    values[::30] = 2**31
    assert len(simple8b.encode(values)) < 1.1 * len(values) / 30 * (8 + 4)


def test_simple8b_rejects_signed_values():
    with pytest.raises(TypeError, match="unsigned"):
        simple8b.encode(np.array([-1]))


@settings(max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == expected


def test_word_cache_is_used_only_when_tokenizer_drops_whitespace():
    assert TextEncoder(tokenizer_path("word_bpe_49k.json")).is_wordwise
    assert not TextEncoder(tokenizer_path("byte_bpe_50k.json")).is_wordwise


def test_token_files_contain_all_documents_sorted_by_id(spark, tmp_path, as_if_large):
    rows = [
        *make_edge_case_rows(),
        (None, "no id"),
        *[(7000, "repeated")] * 40,
        (7000, "other"),
    ]
    output_dir = str(tmp_path / "the tokens")
    write_tokens(
        with_clashing_columns(documents(spark, rows)),
        output_dir,
        tokenizer_path(),
        end_id=1,
    )
    stored_rows = sorted(
        read_tokens(spark, output_dir).collect(), key=lambda row: row.start
    )
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = to_multiset(
        (n, *tokenizer.encode(text or "").ids, 1) for n, text, *_ in rows
    )
    assert to_multiset((row.doc_id, *row.ids) for row in stored_rows) == expected
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [*sorted(doc_ids[:-1]), None]
    end_offsets = list(accumulate(len(row.ids) for row in stored_rows))
    assert [
        row.start + row.n_tokens for row in stored_rows
    ] == end_offsets and stored_rows[0].start == 0
    assert len(list((tmp_path / "the tokens").glob("*.s8b"))) > 1


def test_corrupt_frame_raises_on_read(spark, tmp_path):
    write_tokens(
        documents(spark, [(1, "some words")]), str(tmp_path), tokenizer_path(), end_id=1
    )
    (file,) = tmp_path.glob("*.s8b")
    # Deliberately corrupted for the test.
    file.write_bytes(file.read_bytes()[:-1] + b"?")
    with pytest.raises(Exception, match="is damaged at byte 0"):
        read_tokens(spark, str(tmp_path)).collect()

import hashlib
import os
import random
import re
import struct
import sys
from itertools import batched

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from firmlink.llm import bpe, queries
from firmlink.llm.bpe_vocabulary import Vocabulary
from firmlink.scratch import create_small_df
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_text,
    read_table_rows,
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )

    def round_trip(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids), tokenizer.decode(
            ids, skip_special_tokens=False
        )

    return round_trip


def test_edge_case_round_trip_matches_tokenizers_library(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's DON'T 'll x'sy !'s 2024 ½²",
        "a<|endoftext|>b <|ENDOFTEXT|><|startoftext|≯ a</w>",
    ]
    texts += [
        "\x1c\x1f\x85᠎​﻿",
        "a" * 50_001,
        "!" * 3000,
        generate_text(1, 60_000),
        generate_text(2, 4000).replace(" ", ""),
    ]
    texts += [
        "a\u0558b old \U0001f600's a\u1ac1\u0316 \u1c89X<|endoftext|>\U00010d50 words"
    ]
    documents_df = make_documents_df(
        spark, [(None, text) for text in texts + texts[:6]]
    )
    expected = sort_rows((text, *library(text)) for text in texts + texts[:6])
    for result_df in bpe.round_trip(documents_df, vocabulary), bpe.decode(
        bpe.encode(documents_df, vocabulary), vocabulary
    ):
        assert result_df.columns == documents_df.columns
        assert (
            collect_sorted_rows(result_df, "text", "token_ids", "decoded") == expected
        )


def test_handles_empty_input_nulls_and_unknown_token_ids(spark, vocabulary):
    assert bpe.round_trip(make_documents_df(spark, []), vocabulary).collect() == []
    assert collect_sorted_rows(
        bpe.round_trip(make_documents_df(spark, [(1, None)]), vocabulary),
        "token_ids",
        "decoded",
    ) == [(b"", "")]
    encoded_df = create_small_df(
        spark, [(None,), (struct.pack("<3I", 0, 4_000_000_000, 1),)], "token_ids binary"
    )
    assert collect_sorted_rows(bpe.decode(encoded_df, vocabulary), "decoded") == [
        ('! "',),
        ("",),
    ]


def test_query_digests_match_library(spark, sample_dir, library):
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        ids, decoded = library(text)
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, decoded.encode()))
        expected.append((doc_id, len(ids) // 4, *digests))
    assert collect_sorted_rows(
        queries.token_round_trip(spark, sample_dir)
    ) == sort_rows(expected)


def test_encoding_of_single_and_concatenated_tokens_matches_library(
    vocabulary, library
):
    words = sorted(
        {
            match[1]
            for token in vocabulary.spellings
            if (match := re.fullmatch("([a-z]+)(</w>)?", token))
        }
    )
    rng = random.Random(0)
    words = {*words, *("".join(rng.choices(words, k=3)) for _ in range(5000))}
    assert dict(vocabulary.encode_words(words)) == {
        word: library(word)[0] for word in words
    }


def test_normalization_and_pre_tokenization_match_library_for_all_characters(
    vocabulary,
):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    characters = regex.findall(
        r"[^\p{Cn}\p{Cs}\p{Co}]", "".join(map(chr, range(0x110000)))
    )
    for batch in batched(characters, 2000):
        lines = "".join(f"a{character}b a{character}\u0316\n" for character in batch)
        words = tokenizer.pre_tokenizer[0].pre_tokenize_str(
            tokenizer.normalizer.normalize_str(lines)
        )
        assert [piece for piece in vocabulary.pieces(lines) if piece != "\n"] == [
            word for word, _ in words
        ]


@settings(deadline=None)
@given(st.sets(st.text("aehé", min_size=1, max_size=25)))
def test_shared_prefixes_do_not_affect_word_encoding(vocabulary, library, words):
    assert dict(vocabulary.encode_words(words)) == {
        word: library(word)[0] for word in words
    }


def test_word_cache_is_memory_bounded_and_eviction_preserves_token_ids(
    vocabulary, library
):
    rng = random.Random(0)
    encoder = bpe._Encoder(vocabulary)
    # Random words, nearly all distinct.
    texts = [
        " ".join("".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(20_000))
        for _ in range(16)
    ]
    for text in texts:
        encoder.encode(pa.array([text]))
        assert (
            sum(
                map(
                    sys.getsizeof,
                    (encoder._known, *encoder._known, *encoder._known.values()),
                )
            )
            < 28 << 20
        )
    repeated_texts = [texts[0], texts[7], f"<|endoftext|> {texts[-1]}"]
    assert encoder.encode(pa.array(repeated_texts)).to_pylist() == [
        library(text)[0] for text in repeated_texts
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

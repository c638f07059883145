import base64
import hashlib
import itertools
import os
import random
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchcast.llm import queries
from pitchcast.llm.batches import TextBuffer
from pitchcast.llm.byte_bpe import DEFAULT_RANKS, ByteBpe
from pitchcast.llm.pieces import SPLIT_PATTERN, character_classes, pretokenize
from pitchcast.llm.tokenization import decode_documents, encode_documents
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
)
from tests.support import collect_sorted_rows

BYTE_RANKS = {bytes([value]): value for value in range(256)}


def load_tiktoken_encoder(ranks_file=DEFAULT_RANKS):
    lines = map(
        bytes.split,
        Path(os.environ["TOKENIZER_DIR"], ranks_file).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        ranks_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids():
    return load_tiktoken_encoder()


def encode(vocabulary, texts):
    return vocabulary.encode(pa.array(texts, pa.string())).to_pylist()


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.text() | st.text(" \n\t\x1c\x85  'stlLé1²!.😀"), max_size=20))
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenize_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product(" \n\u2003'slé1!", repeat=length)
    ]
    pieces, offsets = pretokenize(TextBuffer.of(pa.array(texts)), character_classes())
    decoded_pieces = [
        piece.decode() for piece in pieces.dictionary_decode().to_pylist()
    ]
    expected = list(map(regex.compile(SPLIT_PATTERN).findall, texts))
    assert [
        decoded_pieces[start:end] for start, end in itertools.pairwise(offsets)
    ] == expected


def test_character_classes_match_tiktoken_across_unicode_planes(
    vocabulary, expected_ids
):
    text = "'s".join(
        chr(code_point)
        for code_point in range(0, 0x40000, 7)
        if not 0xD800 <= code_point < 0xE000
    )
    assert encode(vocabulary, [text]) == [expected_ids(text)]


def test_encodes_pieces_within_and_beyond_length_buckets(vocabulary, expected_ids):
    rng = random.Random(0)
    lengths = [*range(1, 70), 127, 128, 129, 256, 511, 512, 513, 20_000]
    texts = [
        "".join(rng.choices(letters, k=n))
        for n in lengths
        for letters in ("a", "thea", "-=", "0189", "é東")
    ]
    assert encode(vocabulary, texts) == [expected_ids(text) for text in texts]


@pytest.mark.parametrize("letters", ["a", "etaoinshrdlu"])
def test_encodes_multi_megabyte_piece_within_memory_limit(
    vocabulary, expected_ids, letters
):
    text = " " + "".join(random.Random(1).choices(letters, k=2_000_000))
    tracemalloc.start()
    ids = vocabulary.encode(pa.array([text]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 100 * len(text)
    assert vocabulary.decode(ids).to_pylist() == [text.encode()]
    # Any contiguous slice of a piece's tokens re-encodes to itself, so check short slices to keep tiktoken fast.
    for token_slice in (
        ids.values[start : start + 3000].to_pylist()
        for start in (0, 200_000, len(ids.values) - 3000)
    ):
        assert token_slice == expected_ids(
            vocabulary.decode(pa.array([token_slice]))[0].as_py().decode()
        )


def test_long_piece_merges_match_tiktoken_for_random_ranks():
    rng = random.Random(2)
    tokens = [
        bytes(token)
        for length in (2, 3, 4, 5)
        for token in itertools.product(b"ab", repeat=length)
    ]
    for _ in range(10):
        ranks = BYTE_RANKS | {
            token: 256 + rank for rank, token in enumerate(rng.sample(tokens, 40))
        }
        reference_tokenizer = tiktoken.Encoding(
            "made up", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        texts = [
            "".join(rng.choices(letters, k=600))
            for letters in ("ab", "aaab", "a", ["ab"])
        ]
        assert encode(ByteBpe(ranks), texts) == list(
            map(reference_tokenizer.encode_ordinary, texts)
        )


def test_multilingual_vocabulary_matches_tiktoken():
    ranks_file = "byte_bpe_multi_50k.tiktoken"
    texts = [generate_prose(1, 300), "Привет, 世界! <|endoftext|>"]
    tokenizer = ByteBpe.load(os.path.join(os.environ["TOKENIZER_DIR"], ranks_file))
    assert encode(tokenizer, texts) == list(
        map(load_tiktoken_encoder(ranks_file), texts)
    )


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    tokenizer = ByteBpe(BYTE_RANKS | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259})
    assert encode(tokenizer, ["abc", "aaa", "xyz", "xyzx"]) == [
        [97, 256],
        [258, 97],
        [259],
        [120, 121, 122, 120],
    ]
    assert encode(tokenizer, ["a" * 1001]) == [[258] * 500 + [97]]
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})


def test_edge_case_rows_round_trip(make, vocabulary, expected_ids):
    decoded_df = decode_documents(
        encode_documents(documents(make, make_edge_case_rows()), vocabulary), vocabulary
    )
    assert collect_sorted_rows(decoded_df) == sort_rows(
        (i, expected_ids(text or ""), (text or "").encode())
        for i, text in make_edge_case_rows()
    )
    assert collect_sorted_rows(encode_documents(documents(make, []), vocabulary)) == []


def test_unknown_ids_decode_to_null(make, vocabulary):
    rows = [
        (doc_id, ids, "noise")
        for doc_id, ids in enumerate(
            [None, [], [64, -1], [vocabulary.size], [None], [64]]
        )
    ]
    decoded_df = decode_documents(
        make("doc_id int, ids array<bigint>, decoded string", rows), vocabulary
    )
    assert [row[2] for row in collect_sorted_rows(decoded_df)] == [
        None,
        b"",
        None,
        None,
        None,
        b"a",
    ]


def test_encoding_matches_tiktoken_on_stored_documents(spark, data_dir, expected_ids):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(s.encode()).hexdigest()
                for s in (" ".join(map(str, ids)), text)
            ),
        )

    expected = sort_rows(
        build_expected_row(doc_id, text or "")
        for doc_id, text in read_table_rows(data_dir)
    )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, data_dir)) == expected

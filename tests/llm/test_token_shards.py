import hashlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from pitchcast.llm import queries, token_shards
from pitchcast.llm.feistel import permute
from pitchcast.llm.token_shards import (
    read_index,
    read_layout,
    read_sequences,
    write_token_shards,
)
from pitchcast.sources.folders import Folder
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
)
from tests.llm.test_tokenization import load_tiktoken_encoder
from tests.support import SimulatedCrash, crash_on_call

SMALL_SHARD_CONFIG = {
    "sequence_length": 64,
    "sequences_per_shard": 500,
    "documents_per_pack": 10,
}


def decode_shard_texts(shard_dir, index, vocabulary):
    """Restore sequence order, strip padding, split on end-of-text tokens and decode each document."""
    sequences_by_slot = list(read_sequences(shard_dir))
    tokens = np.concatenate(
        [
            sequences_by_slot[row.slot][: row.n_tokens]
            for row in sorted(index, key=lambda row: row.sequence)
        ]
    )
    eot_positions = np.flatnonzero(tokens == vocabulary.size)
    assert eot_positions[-1] == len(tokens) - 1
    ids = [
        doc_tokens[:-1].tolist()
        for doc_tokens in np.split(tokens, eot_positions[:-1] + 1)
    ]
    return [
        text.decode()
        for text in vocabulary.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist()
    ]


def reference_shuffle_index(index, size, key):
    """Permute an index using a pure-Python Feistel network with cycle walking."""
    half_bits = next(bits for bits in range(1, 33) if 4**bits >= size)
    digest = hashlib.sha512(key.encode()).digest()
    while True:
        left, right = divmod(index, 2**half_bits)
        for offset in range(0, 64, 8):
            round_hash = (
                right + int.from_bytes(digest[offset : offset + 8], "little")
            ) % 2**64
            for shift, factor in (
                (30, 0xBF58476D1CE4E5B9),
                (27, 0x94D049BB133111EB),
                (31, 1),
            ):
                round_hash = (round_hash ^ round_hash >> shift) * factor % 2**64
            left, right = right, left ^ round_hash % 2**half_bits
        if (index := left * 2**half_bits + right) < size:
            return index


def reference_shard_bytes(rows, key, eot_id):
    """Hash-partition, tokenize, pack and shuffle rows in plain Python, using the `SMALL_SHARD_CONFIG` settings."""
    packs = [[] for _ in range(len(rows) // 10 + 1)]
    encode = load_tiktoken_encoder()
    for doc_id, text in rows:
        row_hash = xxhash.xxh64_intdigest(
            text.encode(), xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), 42)
        )
        row_hash -= 2**64 * (row_hash >= 2**63)
        packs[row_hash % len(packs)].append((row_hash, text))
    sequences = []
    for pack in packs:
        tokens = [
            token for _, text in sorted(pack) for token in [*encode(text), eot_id]
        ]
        tokens += [eot_id] * (-len(tokens) % 64)
        sequences += [tokens[start : start + 64] for start in range(0, len(tokens), 64)]
    shuffled_indices = sorted(
        range(len(sequences)),
        key=lambda i: reference_shuffle_index(i, len(sequences), key),
    )
    return np.array([sequences[i] for i in shuffled_indices], "<u2").tobytes()


def test_shards_match_reference_across_keys_and_task_counts(
    make, vocabulary, tmp_path, monkeypatch
):
    rows = [(doc_id, generate_prose(doc_id, doc_id % 70)) for doc_id in range(300)]
    bytes_by_key = {}
    for key, documents_per_task in {"epoch-0": 100_000, "epoch-1": 23}.items():
        monkeypatch.setattr(token_shards, "_DOCUMENTS_PER_TASK", documents_per_task)
        write_token_shards(
            documents(make, rows),
            str(tmp_path / key),
            vocabulary,
            key=key,
            **SMALL_SHARD_CONFIG,
        )
        bytes_by_key[key] = b"".join(
            file.read_bytes() for file in sorted((tmp_path / key).glob("shard-*.bin"))
        )
        assert bytes_by_key[key] == reference_shard_bytes(rows, key, vocabulary.size)
    assert bytes_by_key["epoch-0"] != bytes_by_key["epoch-1"]


def test_manifest_is_not_written_when_shard_is_truncated(make, vocabulary, tmp_path):
    docs = documents(make, [(1, generate_prose(1, 40))])
    with crash_on_call(token_shards, "_verify_shards", 1), pytest.raises(
        SimulatedCrash
    ):
        write_token_shards(docs, str(tmp_path), vocabulary, **SMALL_SHARD_CONFIG)
    (tmp_path / "shard-000000.bin").write_bytes(b"cut")
    with pytest.raises(OSError, match="share this folder"):
        write_token_shards(docs, str(tmp_path), vocabulary, **SMALL_SHARD_CONFIG)
    assert not (tmp_path / "manifest.json").exists()


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective(size):
    assert sorted(permute(np.arange(size), size, "key")) == list(range(size))


def test_permutation_is_well_mixed_and_deterministic_per_key():
    indices = np.arange(10_000)
    permutation_a = permute(indices, 10_000, "one")
    permutation_b = permute(indices, 10_000, "other")
    assert (
        abs(np.corrcoef(indices, permutation_a)[0, 1]) < 0.05
        and (permutation_a == permutation_b).sum() < 10
    )
    assert (permute(indices[7::13], 10_000, "one") == permutation_a[7::13]).all()
    assert permute(np.array([10**12]), 10**12 + 1, "one")[0] <= 10**12
    with pytest.raises(ValueError, match="0 to 9"):
        permute(np.array([10]), 10, "one")


def test_heavily_duplicated_rows_are_preserved_and_distributed_across_packs(
    make, vocabulary, tmp_path, no_broadcasts
):
    rows = (
        [(doc_id, generate_prose(doc_id, 5)) for doc_id in range(400)]
        + [(None, "again")] * 203
        + [(7, None)] * 11
    )
    index = write_token_shards(
        documents(make, rows), str(tmp_path), vocabulary, passes=1, **SMALL_SHARD_CONFIG
    ).collect()
    decoded_texts = decode_shard_texts(str(tmp_path), index, vocabulary)
    assert sorted(decoded_texts) == sorted(text or "" for _, text in rows)
    assert max(len(list(run)) for _, run in groupby(decoded_texts)) <= 40


def test_shards_preserve_all_documents_regardless_of_partitioning(
    spark, make, vocabulary, tmp_path
):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, generate_prose(doc_id, doc_id)) for doc_id in range(50)),
    ]
    shard_dir = tmp_path / "one place"
    repartitioned_dir = tmp_path / "other"
    index = write_token_shards(
        documents(make, rows), str(shard_dir), vocabulary, **SMALL_SHARD_CONFIG
    ).collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        reversed_docs = documents(make, rows[::-1]).repartition(3)
        repartitioned_index = write_token_shards(
            reversed_docs,
            str(repartitioned_dir),
            vocabulary,
            passes=1,
            **SMALL_SHARD_CONFIG,
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

    layout = read_layout(str(shard_dir))
    shards = [file.read_bytes() for file in sorted(shard_dir.glob("shard-*.bin"))]
    assert shards == [
        file.read_bytes() for file in sorted(repartitioned_dir.glob("shard-*.bin"))
    ]
    assert sorted(index) == sorted(repartitioned_index)
    assert len(shards) == layout.shards > 3 and {
        len(shard) for shard in shards[:-1]
    } == {500 * 128}
    assert (
        sorted(row.slot for row in index)
        == sorted(row.sequence for row in index)
        == [*range(layout.sequences)]
    )
    for row in index:
        record = shards[row.shard][row.byte_offset : row.byte_offset + layout.stride]
        assert hashlib.sha256(record).hexdigest() == row.tokens_sha256

    assert sorted(decode_shard_texts(str(shard_dir), index, vocabulary)) == sorted(
        text or "" for _, text in rows
    )
    indexed_doc_ids = [
        doc_id
        for row in sorted(index, key=lambda row: row.sequence)
        for doc_id in row.doc_ids
    ]
    assert sorted(
        doc_id for doc_id, _ in groupby(indexed_doc_ids) if doc_id in range(50)
    ) == [*range(50)]

    all_sequences = np.array(list(read_sequences(str(shard_dir))))
    for slot in (1, 499, 500, 1234, layout.sequences - 1):
        assert np.array_equal(
            list(read_sequences(str(shard_dir), slot)), all_sequences[slot:]
        )
    assert list(read_sequences(str(shard_dir), layout.sequences)) == []
    with pytest.raises(FileExistsError):
        write_token_shards(documents(make, rows), str(shard_dir), vocabulary)


def test_interrupted_write_resumes_after_completed_passes_and_rejects_changed_input(
    spark, make, vocabulary, tmp_path
):
    rows = [(doc_id, generate_prose(doc_id, 40)) for doc_id in range(30)]
    shard_dir = str(tmp_path)
    config = SMALL_SHARD_CONFIG | {"sequences_per_shard": 8}
    # Crash after the second pass writes its shards and index, but before it is marked complete.
    with crash_on_call(Folder, "publish_text", 3), pytest.raises(SimulatedCrash):
        write_token_shards(documents(make, rows), shard_dir, vocabulary, **config)
    original_mtime_ns = (tmp_path / "shard-000000.bin").stat().st_mtime_ns
    with pytest.raises(FileNotFoundError):
        read_index(spark, shard_dir)
    with pytest.raises(FileExistsError, match="other rows"):
        write_token_shards(
            documents(make, [(0, f"{rows[0][1]}!"), *rows[1:]]),
            shard_dir,
            vocabulary,
            **config,
        )

    index = write_token_shards(
        documents(make, rows), shard_dir, vocabulary, **config
    ).collect()
    assert (tmp_path / "shard-000000.bin").stat().st_mtime_ns == original_mtime_ns
    assert sorted(row.slot for row in index) == [
        *range(read_layout(shard_dir).sequences)
    ]
    assert sorted(decode_shard_texts(shard_dir, index, vocabulary)) == sorted(
        text for _, text in rows
    )


def test_empty_input_writes_manifest_with_no_sequences(make, vocabulary, tmp_path):
    assert (
        write_token_shards(documents(make, []), str(tmp_path), vocabulary).count() == 0
    )
    assert (
        read_layout(str(tmp_path)).sequences == 0
        and list(read_sequences(str(tmp_path))) == []
    )


def test_stored_documents_round_trip(spark, data_dir, vocabulary, tmp_path):
    index = queries.training_shards(spark, data_dir, str(tmp_path)).collect()
    assert sorted(decode_shard_texts(str(tmp_path), index, vocabulary)) == sorted(
        text or "" for _, text in read_table_rows(data_dir)
    )

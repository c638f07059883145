"""Write and read binary token shards that are pre-shuffled into training order.

Documents are tokenised and packed into fixed-length sequences. A keyed permutation assigns every sequence a global
slot, and each range of slots is written as one fixed-stride file. A trainer reads the files sequentially and needs
only the number of consumed sequences to resume.

    FOLDER/plan.json              the settings and a digest of all sequences, written first
    FOLDER/shard-000000.bin ...   concatenated sequences of little-endian token ids
    FOLDER/index/PART/            Parquet, one row per sequence
    FOLDER/pass-0 ...             completion marker for a range of shards, containing the path of its index part
    FOLDER/manifest.json          the `ShardLayout`, written last: without it the folder is incomplete
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.llm.batches import (
    TextBuffer,
    changes,
    lists,
    lengths_to_offsets,
    ranges,
    slice_batches,
)
from pitchcast.llm.byte_bpe import ByteBpe
from pitchcast.llm.feistel import permute
from pitchcast.llm.scratch import low_disk_usage
from pitchcast.llm.tokenization import ENCODE_BATCH_BYTES, sanitize_texts
from pitchcast.operators.skew import broadcast_if_small
from pitchcast.runtime import get_parallelism, scratch_scope, snapshot
from pitchcast.sources.folders import Folder

_DOCUMENTS_PER_TASK = 100_000
_PLAN, _MANIFEST = "plan.json", "manifest.json"

_SEQUENCE_SCHEMA = "task int, place_in_task long, pack int, place long, n_tokens int, doc_ids array<long>, tokens binary"
_SLOT_SCHEMA = "slot long, sequence long, n_tokens int, doc_ids array<long>"
_INDEX_SCHEMA = f"{_SLOT_SCHEMA}, shard long, byte_offset long, tokens_sha256 string"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata that a reader needs to locate the sequence in any slot."""

    sequences: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_of_text: int
    key: str

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: ByteBpe,
    *,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    documents_per_pack: int = 1000,
    passes: int = 3,
) -> DataFrame:
    """Write `docs` as token shards to a `folder` that has no manifest yet, and return the sequence index.

    The index has `slot`, `sequence` (its number before shuffling), `n_tokens` (excluding padding), `doc_ids`, `shard`,
    `byte_offset` and `tokens_sha256`. Documents are hash-partitioned into packs of about `documents_per_pack`. Each
    document is followed by the end-of-text id, `vocabulary.size`, which also pads the last sequence of a pack; nothing
    is truncated. The output bytes depend only on the rows and these settings, not on partitioning or retries. The
    shards are written in `passes` ranges, so only one range's tokens are shuffled at a time. Rerunning an interrupted
    call tokenises again but skips the completed ranges. Resuming with different rows or settings raises
    `FileExistsError`.

    A null or empty text produces only its end-of-text token. Duplicate rows are kept, and heavily duplicated ones are
    salted across packs. Null ids are listed as null. Other columns are ignored, and an empty input produces a manifest
    with zero sequences. A very long text spans as many sequences as it needs; it is encoded whole in one task (see
    `ByteBpe.encode` for the memory cost).
    """
    if min(sequence_length, sequences_per_shard, documents_per_pack, passes) < 1:
        raise ValueError("Lengths, sizes and passes must be positive")
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if _MANIFEST in target:
        raise FileExistsError(f"{target.uri} already holds token shards")
    dtype = "<u2" if vocabulary.size < 1 << 16 else "<u4"
    num_docs = docs.count()
    num_packs = num_docs // documents_per_pack + 1
    num_tasks = min(
        num_packs, max(get_parallelism(spark), num_docs // _DOCUMENTS_PER_TASK)
    )

    with low_disk_usage(spark), scratch_scope():
        partitioned_docs = (
            _salt_duplicate_rows(sanitize_texts(docs), documents_per_pack)
            .selectExpr("*", f"int(pmod(turn, {num_packs})) AS pack")
            .selectExpr("*", f"int(pack * {num_tasks}L DIV {num_packs}) AS task")
            .repartitionById(num_tasks, "task")
            .sortWithinPartitions("pack", "turn", "doc_id")
            .selectExpr(
                "task",
                "pack",
                "text",
                "explode(array_repeat(doc_id, copies)) AS doc_id",
            )
        )
        packed = snapshot(
            partitioned_docs.mapInArrow(
                partial(_pack_sequences, vocabulary, sequence_length, dtype),
                _SEQUENCE_SCHEMA,
            ),
            digest=F.expr(
                "coalesce(bit_xor(xxhash64(pack, place, doc_ids, tokens)), 0)"
            ),
        )
        # Each task numbers the sequences of its consecutive packs, so global numbering only needs per-task offsets.
        task_counts = dict(packed.rows.groupBy("task").count().collect())
        task_offsets = lengths_to_offsets(
            [task_counts.get(task, 0) for task in range(num_tasks)]
        )
        layout = ShardLayout(
            int(task_offsets[-1]),
            sequence_length,
            sequences_per_shard,
            dtype,
            vocabulary.size,
            key,
        )
        _write_or_validate_plan(
            target, json.dumps(asdict(layout) | {"passes": passes, **packed.metrics})
        )
        shards_per_pass = max(-(-layout.shards // passes), 1)
        for pass_number, first_shard in enumerate(
            range(0, max(layout.shards, 1), shards_per_pass)
        ):
            if _pass_name(pass_number) in target:
                continue
            slots = range(
                first_shard * sequences_per_shard,
                (first_shard + shards_per_pass) * sequences_per_shard,
            )
            # Each attempt writes to a unique path, so partial output from an interrupted attempt is never read.
            index_part = f"index/{uuid.uuid4().hex}"
            (
                packed.rows.mapInArrow(
                    partial(_assign_slots, slots, task_offsets, key),
                    f"{_SLOT_SCHEMA}, tokens binary",
                )
                .repartitionById(
                    shards_per_pass,
                    F.expr(f"int(slot DIV {sequences_per_shard} - {first_shard})"),
                )
                .sortWithinPartitions("slot")
                .mapInArrow(partial(_write_shard, target.uri, layout), _INDEX_SCHEMA)
                .write.parquet(f"{target.uri}/{index_part}")
            )
            target.publish_text(_pass_name(pass_number), index_part)
    _verify_shards(spark, target.uri, layout)
    target.publish_text(_MANIFEST, json.dumps(asdict(layout)))
    return read_index(spark, target.uri)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sequence index of a completed shard folder, as returned by `write_token_shards`."""
    target = Folder(spark, folder)
    if _MANIFEST not in target:
        raise FileNotFoundError(f"{target.uri} holds no finished token shards")
    pass_markers = map(_pass_name, range(json.loads(target.read_text(_PLAN))["passes"]))
    index_paths = [
        f"{target.uri}/{target.read_text(name)}"
        for name in pass_markers
        if name in target
    ]
    return spark.read.schema(_INDEX_SCHEMA).parquet(*index_paths)


def read_layout(folder: str) -> ShardLayout:
    """Read the manifest of a completed shard folder."""
    filesystem, path = _locate(folder)
    with filesystem.open_input_stream(f"{path}/{_MANIFEST}") as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, seeking directly to `first_slot`. Trainers can call this without Spark."""
    layout, (filesystem, path) = read_layout(folder), _locate(folder)
    if first_slot >= layout.sequences:
        return
    first_shard, num_skipped = divmod(first_slot, layout.sequences_per_shard)
    for shard in range(first_shard, layout.shards):
        with filesystem.open_input_file(f"{path}/{_shard_name(shard)}") as file:
            file.seek(num_skipped * layout.stride if shard == first_shard else 0)
            while records := file.read(256 * layout.stride):
                yield from np.frombuffer(records, layout.dtype).reshape(
                    -1, layout.sequence_length
                )


def _salt_duplicate_rows(texts: DataFrame, size: int) -> DataFrame:
    """Return the rows as groups of up to `size` identical `copies`, each with a partitioning hash in `turn`.

    Most rows form a group of one. Duplicates share a hash and would all land in one pack, so the rows of any id with
    more than `size` rows are counted and split into groups, and each group's hash is salted with its offset.
    """
    unsalted_exprs = ("doc_id", "text", "1 AS copies", "xxhash64(doc_id, text) AS turn")
    id_counts = texts.groupBy(F.col("doc_id").alias("crowded_id")).count()
    skewed = snapshot(id_counts.filter(F.col("count") > size), ids=F.count("*"))
    if not skewed.metrics["ids"]:
        return texts.selectExpr(*unsalted_exprs)
    skewed_ids = broadcast_if_small(skewed.rows, skewed.metrics["ids"])
    join_condition = F.expr("doc_id <=> crowded_id")
    duplicate_counts = (
        texts.join(skewed_ids, join_condition, "left_semi")
        .groupBy("doc_id", "text")
        .count()
    )
    salted = duplicate_counts.selectExpr(
        "*", f"explode(sequence(0L, count - 1, {size}L)) AS dealt"
    ).selectExpr(
        "doc_id",
        "text",
        f"int(least(count - dealt, {size})) AS copies",
        "xxhash64(doc_id, text, dealt) AS turn",
    )
    return (
        texts.join(skewed_ids, join_condition, "left_anti")
        .selectExpr(*unsalted_exprs)
        .union(salted)
    )


def _write_or_validate_plan(target: Folder, plan: str) -> None:
    """Write the plan file or, when resuming an interrupted job, check that the existing plan matches."""
    if _PLAN not in target:
        target.publish_text(_PLAN, plan)
    elif target.read_text(_PLAN) != plan:
        raise FileExistsError(
            f"{target.uri} holds unfinished shards of other rows or settings"
        )


def _verify_shards(spark: SparkSession, folder: str, layout: ShardLayout) -> None:
    """Check the shard count and total size that Spark sees, since tasks write through their own filesystem client."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="shard-*.bin", recursiveFileLookup=True)
        .load(folder)
    )
    actual = tuple(files.selectExpr("count(*)", "coalesce(sum(length), 0)").first())
    if actual != (expected := (layout.shards, layout.sequences * layout.stride)):
        raise OSError(
            f"{folder} has (shards, bytes) {actual} instead of {expected}. Executors must share this folder."
        )


def _pack_sequences(
    vocabulary: ByteBpe, length: int, dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenise documents and pack them into numbered, fixed-length sequences. The input must be sorted by pack."""

    def tokenize_chunks() -> (
        Iterator[tuple[tuple[int, int], pa.Array, np.ndarray, np.ndarray]]
    ):
        for batch in slice_batches(batches, size=ENCODE_BATCH_BYTES):
            ids = vocabulary.encode(batch["text"])
            tasks = batch["task"].to_numpy()
            packs = batch["pack"].to_numpy()
            tokens = np.insert(
                ids.values.to_numpy().astype(dtype),
                ids.offsets.to_numpy()[1:],
                vocabulary.size,
            )
            offsets = ids.offsets.to_numpy() + np.arange(len(batch) + 1)
            for start, end in pairwise([*np.flatnonzero(changes(packs)), len(batch)]):
                doc_ends = offsets[start + 1 : end + 1] - offsets[start]
                pack_key = tasks[start], packs[start]
                yield pack_key, batch["doc_id"][start:end], doc_ends, tokens[
                    offsets[start] : offsets[end]
                ]

    num_emitted = 0
    for (task, pack), chunks in groupby(tokenize_chunks(), itemgetter(0)):
        pack_offset = num_emitted
        for doc_ids, tokens in _split_into_sequences(
            (chunk[1:] for chunk in chunks), length
        ):
            starts = np.arange(len(doc_ids) + 1) * length
            padded = np.pad(
                tokens, (0, starts[-1] - len(tokens)), constant_values=vocabulary.size
            )
            yield pa.record_batch(
                {
                    "task": np.full(len(doc_ids), task),
                    "place_in_task": num_emitted + np.arange(len(doc_ids)),
                    "pack": np.full(len(doc_ids), pack),
                    "place": num_emitted - pack_offset + np.arange(len(doc_ids)),
                    "n_tokens": np.minimum(len(tokens) - starts[:-1], length).astype(
                        np.int32
                    ),
                    "doc_ids": doc_ids,
                    "tokens": TextBuffer(
                        padded.view(np.uint8), starts * padded.itemsize
                    )
                    .to_arrow()
                    .cast(pa.binary()),
                }
            )
            num_emitted += len(doc_ids)


def _split_into_sequences(
    chunks: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]], length: int
) -> Iterator[tuple[pa.ListArray, np.ndarray]]:
    """Split a pack's (doc ids, end offsets, tokens) chunks at multiples of `length`, yielding the remainder last."""

    def list_doc_ids_per_sequence(num_tokens: int) -> pa.ListArray:
        starts = np.arange(0, num_tokens, length)
        first, last = (
            np.searchsorted(ends, pos, "right")
            for pos in (starts, np.minimum(starts + length, num_tokens) - 1)
        )
        return lists(
            lengths_to_offsets(last - first + 1),
            doc_ids.take(ranges(first, last - first + 1)),
        )

    doc_ids, ends, tokens = (
        pa.array([], pa.int64()),
        np.zeros(0, np.int64),
        np.zeros(0, np.uint8),
    )
    for chunk_doc_ids, chunk_ends, chunk_tokens in chunks:
        doc_ids, ends = pa.concat_arrays([doc_ids, chunk_doc_ids]), np.append(
            ends, chunk_ends + len(tokens)
        )
        tokens = np.append(tokens, chunk_tokens)
        if split_at := len(tokens) // length * length:
            yield list_doc_ids_per_sequence(split_at), tokens[:split_at]
            doc_ids, ends, tokens = (
                doc_ids.filter(ends > split_at),
                ends[ends > split_at] - split_at,
                tokens[split_at:],
            )
    if len(tokens):
        yield list_doc_ids_per_sequence(len(tokens)), tokens


def _assign_slots(
    slots: range, firsts: np.ndarray, key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each sequence its permuted slot and keep those in `slots`. `firsts` holds the per-task sequence offsets."""
    for batch in batches:
        sequence_ids = (
            firsts[batch["task"].to_numpy()] + batch["place_in_task"].to_numpy()
        )
        slot_ids = permute(sequence_ids, int(firsts[-1]), key)
        passthrough = {name: batch[name] for name in ("n_tokens", "doc_ids", "tokens")}
        with_slots = pa.record_batch(
            {"slot": slot_ids, "sequence": sequence_ids, **passthrough}
        )
        yield with_slots.filter((slot_ids >= slots.start) & (slot_ids < slots.stop))


def _write_shard(
    folder: str, layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition as one shard via a temporary file and yield its index rows. Retries write identical bytes."""
    if (batch := next(batches, None)) is None:
        return
    filesystem, path = _locate(folder)
    filesystem.create_dir(path)
    shard = batch["slot"][0].as_py() // layout.sequences_per_shard
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        while batch is not None:
            records = TextBuffer.of(batch["tokens"]).data
            file.write(records)
            index_columns = {
                "shard": np.full(len(batch), shard),
                "byte_offset": batch["slot"].to_numpy()
                % layout.sequences_per_shard
                * layout.stride,
                "tokens_sha256": [
                    hashlib.sha256(record).hexdigest()
                    for record in records.reshape(len(batch), -1)
                ],
            }
            yield pa.record_batch(
                {name: batch[name] for name in batch.schema.names[:-1]} | index_columns
            )
            batch = next(batches, None)
    filesystem.move(temp_path, f"{path}/{_shard_name(shard)}")


def _shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def _pass_name(number: int) -> str:
    return f"pass-{number}"


def _locate(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or Hadoop-style URI to a PyArrow filesystem and path."""
    if ":/" not in folder:
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe=":/@")
    )

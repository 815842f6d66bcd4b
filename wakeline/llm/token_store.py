"""On-disk token id storage, compressed per document to allow random access.

Short documents compress poorly on their own, so all documents share one trained zstandard dictionary.

    <store>/dictionary.zdict   the compression dictionary
    <store>/shards/*.ids       `MAGIC`, the dictionary's SHA-256, then one zstandard frame per document
    <store>/index/             Parquet: each document's shard, and the offset and size of its frame
    <store>/manifest.json      the id dtype, dictionary hash and ordered shard list; written last

Frames store token ids as little-endian uint16 if the vocabulary fits, otherwise as uint32.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, octet_length, percentile_approx, xxhash64

from wakeline.filesystem import FileSystem
from wakeline.llm.columnar import (
    Texts,
    lengths_to_offsets,
    map_arrow_batches,
    slices_by_size,
    text_slices,
)
from wakeline.llm.tokens import ENCODING_BATCH_BYTES, END_OF_DOCUMENT, Tokenizer
from wakeline.task_files import generate_attempt_file_name, create_file, open_file

MAGIC = b"WLTOKEN1"

DICTIONARY_BYTES = 110 * 2**10
SAMPLE_DOCUMENTS = 2_000

# Each shard is sorted and written by one task. At a few thousand tokens per document, this is about 1 GB.
DOCUMENTS_PER_SHARD = 250_000

# Only short documents benefit from the dictionary, so it is trained on those.
_MAX_SAMPLE_TEXT_BYTES = 8 * 2**10
_LEVEL = 3

_FRAME_SCHEMA = "doc_id bigint, shard int, n_tokens bigint, frame binary"
_INDEX_SCHEMA = "doc_id bigint, shard int, file string, offset bigint, n_bytes bigint, n_tokens bigint, tokens_before bigint"


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    end_id: int = END_OF_DOCUMENT,
    n_shards: int | None = None,
    sample_documents: int = SAMPLE_DOCUMENTS,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> None:
    """Tokenize each `text`, append `end_id`, and write the token ids in ascending `doc_id` order.

    `path` must not already contain a store; leftover files from a failed write are ignored. At most `n_shards`
    shards are written. The default is one per `documents_per_shard` documents or the number of shuffle
    partitions, whichever is larger. The dictionary is trained on at most `sample_documents` short documents,
    and is empty if there are too few samples.

    A null or empty text is stored as just `end_id`. Null `doc_id`s sort first, and rows with duplicate ids are
    all stored, shortest first. Empty input produces an empty store. Extra columns are ignored.
    """
    spark = documents.sparkSession
    path = str(path).rstrip("/")
    fs = FileSystem(spark, path)
    if fs.exists(f"{path}/manifest.json"):
        raise FileExistsError(f"{path} already holds a token store.")
    documents = documents.select(
        col("doc_id").cast("bigint"), col("text").cast("string")
    )
    n_documents = documents.count()
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_shards = n_shards or max(
        n_partitions, math.ceil(n_documents / documents_per_shard)
    )
    shard_bounds = _compute_shard_bounds(documents, n_shards)

    serializer = _Serializer(
        tokenizer, end_id, "<u2" if max(tokenizer.n_ids - 1, end_id) < 2**16 else "<u4"
    )
    dictionary = _train_dictionary(documents, serializer, sample_documents, n_documents)
    root = fs.uri(path)
    digest = hashlib.sha256(dictionary).digest()
    with create_file(root, "dictionary.zdict") as file:
        file.write(dictionary)

    index_dir = f"index/{len(fs.names(f'{path}/index/*')):04d}"
    (
        map_arrow_batches(
            documents,
            lambda batches: _compress(batches, serializer, dictionary, shard_bounds),
            _FRAME_SCHEMA,
        )
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("doc_id", "n_tokens", "frame")
        .mapInArrow(
            lambda batches: _write_shard(batches, f"{root}/shards", MAGIC + digest),
            _INDEX_SCHEMA,
        )
        .write.parquet(f"{path}/{index_dir}")
    )
    shards = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{path}/{index_dir}")
        .groupBy("shard", "file")
        .sum("n_tokens")
        .collect()
    )
    manifest = {
        "tokenizer": tokenizer.version,
        "end_id": end_id,
        "id_type": serializer.id_type,
        "dictionary_sha256": digest.hex(),
        "index": index_dir,
        "shards": [
            {"shard": shard, "file": file, "n_tokens": n_tokens}
            for shard, file, n_tokens in sorted(shards)
        ],
    }
    fs.create_text(f"{path}/manifest.json", json.dumps(manifest, indent=1))


def read_token_store(
    spark: SparkSession, path: str, where: Column | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian uint32 values. `where` is a predicate on `doc_id` or `n_tokens` that is pushed down
    to the index, so only matching frames are read. The read fails if a frame is corrupt or the dictionary does
    not match the one used to write the shards.
    """
    path = str(path).rstrip("/")
    fs = FileSystem(spark, path)
    if not fs.exists(f"{path}/manifest.json"):
        raise FileNotFoundError(f"There is no finished token store at {path}.")
    root = fs.uri(path)
    manifest = json.loads(fs.read_text(f"{path}/manifest.json"))
    with open_file(f"{root}/dictionary.zdict") as file:
        dictionary = file.read()
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {path} is not the one that the store was written with."
        )
    index = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{path}/{manifest['index']}")
        .drop("file")
    )
    return (index if where is None else index.filter(where)).mapInArrow(
        lambda batches: _read_frames(batches, root, manifest, dictionary),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


@dataclass(frozen=True)
class _Serializer:
    tokenizer: Tokenizer
    end_id: int
    id_type: str

    def arrays(self, texts: pa.Array) -> list[np.ndarray]:
        ids, offsets = self.tokenizer.encode(texts).each_followed_by(self.end_id)
        cast_ids = ids.astype(self.id_type)
        return [cast_ids[start:end] for start, end in pairwise(offsets.tolist())]


def _compute_shard_bounds(documents: DataFrame, n_shards: int) -> np.ndarray:
    """Return the inclusive upper `doc_id` bound of every shard except the last.

    Range partitioning would compute its own bounds, but its sampling pass would tokenize every text a second time.
    """
    quantiles = expr(
        f"array({', '.join(f'{shard / n_shards}D' for shard in range(1, n_shards + 1))})"
    )
    bounds_expr = percentile_approx("doc_id", quantiles, max(10_000, 10 * n_shards))
    (shard_bounds,) = documents.agg(bounds_expr).first()
    return np.array(shard_bounds or [], np.int64)[:-1]


def _train_dictionary(
    documents: DataFrame, serializer: _Serializer, n_samples: int, n_documents: int
) -> bytes:
    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffers = [ids.tobytes() for ids in serializer.arrays(batch["text"])]
            yield pa.record_batch({"ids": pa.array(buffers, pa.binary())})

    sampled = documents.select("text").sample(
        min(1.0, n_samples / max(n_documents, 1)), seed=0
    )
    serialized = sampled.filter(
        octet_length("text") <= _MAX_SAMPLE_TEXT_BYTES
    ).mapInArrow(serialize, "ids binary")
    samples = [
        bytes(row.ids) for row in serialized.orderBy(xxhash64("ids")).take(n_samples)
    ]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=200, d=6, level=_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compress(
    batches: Iterator[pa.RecordBatch],
    serializer: _Serializer,
    dictionary: bytes,
    shard_bounds: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(
        _LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    for batch in batches:
        for row_slice in text_slices(batch["text"], ENCODING_BATCH_BYTES):
            doc_ids = batch["doc_id"][row_slice]
            token_arrays = serializer.arrays(batch["text"][row_slice])
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "shard": shard_bounds.searchsorted(
                        doc_ids.fill_null(-(2**63)).to_numpy()
                    ).astype(np.int32),
                    "n_tokens": pa.array(map(len, token_arrays), pa.int64()),
                    "frame": pa.array(
                        map(compressor.compress, token_arrays), pa.binary()
                    ),
                }
            )


def _write_shard(
    batches: Iterator[pa.RecordBatch], output_dir: str, header: bytes
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = generate_attempt_file_name(".ids")
    n_bytes = len(header)
    n_tokens = 0
    with create_file(output_dir, file_name) as file:
        file.write(header)
        for batch in chain([first_batch], batches):
            frames, token_offsets = Texts.of(
                batch["frame"]
            ), n_tokens + lengths_to_offsets(batch["n_tokens"].to_numpy())
            file.write(frames.data)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "file": pa.repeat(file_name, len(batch)),
                    "offset": n_bytes + frames.offsets[:-1],
                    "n_bytes": np.diff(frames.offsets),
                    "n_tokens": batch["n_tokens"],
                    "tokens_before": token_offsets[:-1],
                }
            )
            n_bytes, n_tokens = n_bytes + len(frames.data), token_offsets[-1]


def _read_frames(
    batches: Iterator[pa.RecordBatch], root: str, manifest: dict, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    header = MAGIC + bytes.fromhex(manifest["dictionary_sha256"])
    id_type = np.dtype(manifest["id_type"])
    starts = lengths_to_offsets([shard["n_tokens"] for shard in manifest["shards"]])
    shards = {
        shard["shard"]: (shard["file"], start)
        for shard, start in zip(manifest["shards"], starts, strict=False)
    }
    for entries in chain.from_iterable(map(_group_adjacent_entries, batches)):
        file_name, shard_start = shards[entries["shard"][0].as_py()]
        frame_offsets = lengths_to_offsets(entries["n_bytes"].to_numpy()).tolist()
        with open_file(f"{root}/shards/{file_name}") as file:
            if file.read_at(len(header), 0) != header:
                raise ValueError(
                    f"The shard {file_name} was not written with this store's dictionary."
                )
            frames = memoryview(
                file.read_at(frame_offsets[-1], entries["offset"][0].as_py())
            )
        buffers = [
            decompressor.decompress(frames[start:end])
            for start, end in pairwise(frame_offsets)
        ]
        token_offsets = lengths_to_offsets(list(map(len, buffers))) // id_type.itemsize
        ids = np.frombuffer(b"".join(buffers), id_type).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": entries["doc_id"],
                "start": shard_start + entries["tokens_before"].to_numpy(),
                "n_tokens": np.diff(token_offsets),
                "ids": Texts(ids.view(np.uint8), 4 * token_offsets)
                .to_arrow()
                .cast(pa.binary()),
            }
        )


def _group_adjacent_entries(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index entries with contiguous frames so that each group can be fetched in one size-bounded read."""
    shards, offsets, sizes = (
        index[name].to_numpy() for name in ("shard", "offset", "n_bytes")
    )
    gap_indices = (
        np.flatnonzero(
            (shards[1:] != shards[:-1]) | (offsets[1:] != (offsets + sizes)[:-1])
        )
        + 1
    )
    split_points = {
        *gap_indices.tolist(),
        *(row_slice.start for row_slice in slices_by_size(sizes, 2 * 2**20)),
        len(index),
    }
    return (index[start:end] for start, end in pairwise(sorted(split_points)))

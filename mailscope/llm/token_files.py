"""Storage of token ids in compressed shard files, with random access to individual documents.

A dataset is a folder of ``seekable`` shards with one frame per document, and a Parquet
``manifest`` that lists them in order. A shard's metadata holds the byte width of a token id and the
document ids. Each task attempt writes unique file names, and only shards from successful attempts
are added to the manifest, so readers never see partial output from a lost executor.
"""

import struct
import uuid
from collections.abc import Collection, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope import folders
from mailscope.llm import arrays
from mailscope.llm.corpus import select_keyed_texts
from mailscope.llm.execution import prepare_workers
from mailscope.llm.seekable import FrameReader, FrameWriter
from mailscope.llm.subwords import load_encoder, load_tokenizer, broadcast_vocabulary
from mailscope.scaling.heavy_hitters import get_shuffle_partitions

_HEADER = struct.Struct(
    "<II"
)  # bytes per token id, number of leading documents with a null id
_WRITE_BUFFER_BYTES = 2**20
# Length of the text prefix used to spread rows with the same id across partitions.
_TIEBREAK_CHARS = 32
_SHARD_INT_COLUMNS = ["task", "part", "first_id", "last_id", "n_documents", "n_tokens"]
_SHARD_ARROW_SCHEMA = pa.schema(
    {"file": pa.string(), **dict.fromkeys(_SHARD_INT_COLUMNS, pa.int64())}
)
_SHARD_SPARK_SCHEMA = ", ".join(
    ["file string", *(f"{name} long" for name in _SHARD_INT_COLUMNS)]
)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 2**26,
    level: int = 1,
) -> None:
    """Write each row's token ids, followed by ``end_id``, in ascending ``doc_id`` order.

    Null ids sort first, and rows with duplicate ids are all written, ordered by text. A null or
    empty text produces only ``end_id``, and an empty table produces a dataset with no shards. A
    shard is closed once it reaches ``shard_tokens`` tokens. ``folder`` must not already contain a
    dataset, and must be on a file system that pyarrow can access from the executors.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    folders.make_dirs(spark, folder)
    vocabulary = broadcast_vocabulary(spark, tokenizer_path)
    write_partition = partial(
        _write_shards,
        folders.as_uri(spark, folder),
        vocabulary,
        end_id,
        shard_tokens,
        level,
    )
    shards = (
        select_keyed_texts(docs)
        .select("doc_id", "text")
        .repartitionByRange(
            get_shuffle_partitions(spark),
            "doc_id",
            F.substring("text", 1, _TIEBREAK_CHARS),
        )
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, _SHARD_SPARK_SCHEMA)
    )
    # The unpartitioned window runs in a single task, but there is only one small row per shard.
    preceding_shards = Window.orderBy("task", "part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_offset = F.coalesce(F.sum("n_tokens").over(preceding_shards), F.lit(0))
    shards.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")


def read_tokens(
    spark: SparkSession,
    folder: str,
    doc_ids: Collection[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for all documents, or only those in ``doc_ids``.

    ``start`` is the document's token offset in the dataset. ``ids`` is a list or, if ``packed`` is
    set, a byte string of little-endian unsigned 32-bit integers. Only the requested frames are
    read, and reading a corrupt frame fails the job.
    """
    prepare_workers(spark)
    shards = spark.read.schema(f"{_SHARD_SPARK_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )
    wanted = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)
    read_partition = partial(
        _read_shards, folders.as_uri(spark, folder), wanted, packed
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return shards.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, schema
    )


def _write_shards(
    folder: str,
    vocabulary: Broadcast,
    end_id: int,
    shard_tokens: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(folder)
    max_token_id = max(load_tokenizer(vocabulary.value).get_vocab_size() - 1, end_id)
    width = 2 if max_token_id < 2**16 else 4
    partition_id = TaskContext.get().partitionId()

    def encode_documents() -> Iterator[tuple[int | None, bytes]]:
        for batch in batches:
            token_ids = load_encoder(vocabulary.value).encode(batch["text"])
            flat_ids = (
                token_ids.flatten()
                .cast(pa.uint16() if width == 2 else pa.uint32())
                .to_numpy()
            )
            contents = arrays.byte_strings(
                flat_ids.astype(f"<u{width}"), arrays.list_offsets(token_ids)
            )
            yield from zip(batch["doc_id"].to_pylist(), contents.to_pylist())

    documents = encode_documents()
    end_bytes = end_id.to_bytes(width, "little")
    for part, first_doc in enumerate(documents):
        file_name = f"tokens-{partition_id:06}-{part:04}-{uuid.uuid4().hex}.zst"
        doc_ids = []
        n_tokens = 0
        with file_system.open_output_stream(
            f"{path}/{file_name}", None, _WRITE_BUFFER_BYTES
        ) as stream:
            writer = FrameWriter(stream, level)
            for doc_id, content in chain([first_doc], documents):
                writer.add(content + end_bytes)
                doc_ids.append(doc_id)
                n_tokens += len(content) // width + 1
                if n_tokens >= shard_tokens:
                    break
            n_null_ids = doc_ids.count(None)
            non_null_ids = doc_ids[n_null_ids:]
            writer.finish(
                _HEADER.pack(width, n_null_ids)
                + np.array(non_null_ids, "<i8").tobytes()
            )
        shard = [
            file_name,
            partition_id,
            part,
            min(non_null_ids, default=None),
            doc_ids[-1],
            len(doc_ids),
            n_tokens,
        ]
        yield pa.record_batch([[value] for value in shard], _SHARD_ARROW_SCHEMA)


def _read_shards(
    folder: str,
    wanted: np.ndarray | None,
    packed: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(folder)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        if wanted is None or _shard_may_contain(shard, wanted):
            with file_system.open_input_file(f"{path}/{shard['file']}") as file:
                yield from _read_documents(
                    FrameReader(file), shard["start"], wanted, packed
                )


def _shard_may_contain(shard: dict, wanted: np.ndarray) -> bool:
    if shard["last_id"] is None:
        return False
    return wanted.searchsorted(shard["first_id"]) < wanted.searchsorted(
        shard["last_id"], "right"
    )


def _read_documents(
    reader: FrameReader, shard_offset: int, wanted: np.ndarray | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    width, n_null_ids = _HEADER.unpack_from(reader.metadata)
    non_null_ids = np.frombuffer(reader.metadata, "<i8", offset=_HEADER.size)
    doc_ids = pa.concat_arrays(
        [pa.nulls(n_null_ids, pa.int64()), pa.array(non_null_ids)]
    )
    is_selected = (
        np.ones(len(doc_ids)) if wanted is None else pc.is_in(doc_ids, pa.array(wanted))
    )
    token_offsets = reader.content_offsets // width
    for frame_indices, contents in reader.frames(np.flatnonzero(is_selected)):
        token_ids = np.frombuffer(b"".join(contents), f"<u{width}").astype("<i4")
        n_tokens = token_offsets[frame_indices + 1] - token_offsets[frame_indices]
        split_by_document = arrays.byte_strings if packed else arrays.lists
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(frame_indices),
                "start": shard_offset + token_offsets[frame_indices],
                "n_tokens": n_tokens,
                "ids": split_by_document(
                    token_ids, arrays.lengths_to_offsets(n_tokens)
                ),
            }
        )

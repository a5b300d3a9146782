"""Store token ids in flat binary files that a training job can memory-map.

A corpus is a directory of parts in ascending ``doc_id`` order. Each part has three headerless,
little-endian files:

- ``NAME.ids``: its documents' concatenated token ids, as unsigned integers of ``width`` bytes;
- ``NAME.offsets``: each document's unsigned 64-bit token offset, followed by the end offset;
- ``NAME.docs``: each document's signed 64-bit id and a flag byte that is 1 if the id is null.

The ``manifest`` Parquet table lists each part with its ``base``, the total token count of all
preceding parts. Each task attempt writes under a unique name, and only attempts that Spark
committed appear in the manifest, so a lost or speculative task cannot corrupt the corpus.
"""

import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.llm.arrays import iter_text_chunks
from tickloom.llm.flat_files import create_file, open_file
from tickloom.llm.frames import sanitize_text
from tickloom.llm.pretokens import CHUNK_BYTES, SegmentEncoder, read_tokenizer
from tickloom.storage import exists, materialize, qualify_path

_MANIFEST_SCHEMA = "part long, name string, width long, n_docs long, n_tokens long"
_DOC_DTYPE = np.dtype([("id", "<i8"), ("is_null", "?")])
_IDS_PER_BATCH = 2**20


def _write_ids_and_yield_texts(
    batches: Iterator[pa.RecordBatch], doc_file: pa.NativeFile
) -> Iterator[pa.Array]:
    """Write each batch's document ids to ``doc_file`` and yield its text column."""
    for batch in batches:
        docs = np.empty(len(batch), _DOC_DTYPE)
        docs["id"], docs["is_null"] = (
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_null(),
        )
        doc_file.write(docs.tobytes())
        yield batch["text"]


def _write_part(
    batches: Iterator[pa.RecordBatch],
    encoder: SegmentEncoder,
    corpus_dir: str,
    width: int,
    eos_token_id: int,
) -> dict:
    partition_id = TaskContext.get().partitionId()
    name = f"part-{partition_id:06d}-{uuid.uuid4().hex}"
    n_docs = n_tokens = 0
    with (
        create_file(corpus_dir, f"{name}.ids") as id_file,
        create_file(corpus_dir, f"{name}.offsets") as offset_file,
        create_file(corpus_dir, f"{name}.docs") as doc_file,
    ):
        offset_file.write(bytes(8))
        for chunk in encoder.encode(
            iter_text_chunks(_write_ids_and_yield_texts(batches, doc_file), CHUNK_BYTES)
        ):
            token_ids, offsets = chunk.ids()
            id_file.write(
                np.insert(token_ids.astype(f"<u{width}"), offsets[1:], eos_token_id)
            )
            end_offsets = n_tokens + (offsets + np.arange(len(offsets)))[1:]
            offset_file.write(end_offsets.astype("<u8"))
            n_docs, n_tokens = n_docs + len(end_offsets), int(end_offsets[-1])
    return {
        "part": partition_id,
        "name": name,
        "width": width,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }


def _range_partition_docs(docs: DataFrame) -> DataFrame:
    """Range-partition and sort ids and texts. Skewed ids and duplicate rows may span partitions.

    The keys are short to keep Spark's range sample small. The last key is the source partition id.
    It only breaks ties between identical rows, so it does not affect the data written.
    """
    df = docs.select(F.col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    df = df.withColumns({"hash": F.xxhash64("text"), "origin": F.spark_partition_id()})
    sort_keys = F.asc_nulls_last("doc_id"), F.substring("text", 1, 32), "hash"
    sorted_docs = df.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    return sorted_docs.select("doc_id", "text")


def write_token_files(
    docs: DataFrame,
    corpus_dir: str,
    end_id: int,
    tokenizer_path: str | None = None,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, write a new corpus and return its manifest.

    All executors must be able to access ``corpus_dir``. Token ids use two bytes if they all fit,
    otherwise four. A null or empty text produces only ``end_id``, the EOS token. Null document ids
    sort last. Rows with the same id are all kept, ordered by text prefix and then by text hash.
    Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    corpus_dir = qualify_path(spark, corpus_dir)
    if exists(spark, f"{corpus_dir}/manifest"):
        raise FileExistsError(f"{corpus_dir} already holds a corpus")
    if not 0 <= end_id < 2**32:
        raise ValueError("end_id must be an unsigned 32-bit integer")
    tokenizer_json = read_tokenizer(tokenizer_path)
    width = (
        2
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) < 2**16
        else 4
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            encoder = SegmentEncoder(tokenizer_json, specials_as_text)
            part = _write_part(
                chain([first_batch], batches), encoder, corpus_dir, width, end_id
            )
            yield pa.RecordBatch.from_pylist([part])

    parts = materialize(
        _range_partition_docs(docs).mapInArrow(write_partition, _MANIFEST_SCHEMA),
        "token-parts",
    )
    base_offset = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    parts.withColumn("base", base_offset).write.parquet(f"{corpus_dir}/manifest")
    return read_manifest(spark, corpus_dir)


def read_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read one row per part: ``part``, ``name``, ``width``, ``n_docs``, ``n_tokens``, ``base``."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, base long").parquet(
        f"{corpus_dir}/manifest"
    )


def _read_part(corpus_dir: str, part: dict, with_ids: bool) -> Iterator[pa.RecordBatch]:
    name, width = part["name"], part["width"]
    with (
        open_file(corpus_dir, f"{name}.ids") as id_file,
        open_file(corpus_dir, f"{name}.offsets") as offset_file,
        open_file(corpus_dir, f"{name}.docs") as doc_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), "<i8")
        docs = np.frombuffer(doc_file.read_buffer(), _DOC_DTYPE)
        doc_counts_match = len(docs) == len(offsets) - 1 == part["n_docs"]
        if not doc_counts_match or id_file.size() != width * part["n_tokens"]:
            raise OSError(
                f"the files of {name} do not have the sizes that the manifest states"
            )
        batch_starts = np.searchsorted(
            offsets, np.arange(0, offsets[-1], _IDS_PER_BATCH)
        )
        for batch_start, batch_end in pairwise(np.union1d(batch_starts, [len(docs)])):
            batch_offsets = offsets[batch_start : batch_end + 1] - offsets[batch_start]
            id_file.seek(width * offsets[batch_start])
            token_ids = np.frombuffer(
                id_file.read_buffer(width * batch_offsets[-1]), f"<u{width}"
            ).astype("<u4")
            columns = {
                "doc_id": pa.array(
                    docs["id"][batch_start:batch_end].copy(),
                    mask=docs["is_null"][batch_start:batch_end],
                ),
                "start": part["base"] + offsets[batch_start:batch_end],
                "n_tokens": np.diff(batch_offsets),
                "ids_crc32": [
                    zlib.crc32(token_ids[start:end])
                    for start, end in pairwise(batch_offsets)
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    batch_offsets, token_ids.astype(np.int64)
                )
            yield pa.record_batch(columns)


def read_token_files(
    spark: SparkSession, corpus_dir: str, with_ids: bool = True
) -> DataFrame:
    """Read a corpus as ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optionally ``ids``.

    ``start`` is the document's token offset in the corpus. The checksum covers the token ids as
    little-endian 32-bit integers, regardless of stored width. Truncated part files fail the read.
    """
    corpus_dir = qualify_path(spark, corpus_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from _read_part(corpus_dir, part, with_ids)

    manifest = read_manifest(spark, corpus_dir)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    partitioned_manifest = manifest.repartitionByRange(max(1, manifest.count()), "part")
    return partitioned_manifest.mapInArrow(
        read_partition, schema + ", ids array<long>" * with_ids
    )

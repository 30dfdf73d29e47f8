"""Token ids as flat binary files with 64-bit document offsets, written and read in parallel."""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.encoding import encoder
from shoplens.llm.storage import file_system, fresh_path, pinned, write_file

#: Stands for a NULL ``doc_id`` in the id files.
NO_ID = np.iinfo(np.int64).min
BLOCK = 1 << 22


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Encode ``docs (doc_id, text)`` into files below ``path``, in ascending ``doc_id`` order.

    Documents are range-partitioned by id and each task writes three files, all of
    little-endian integers without headers, so they can be memory-mapped:

    * ``part-N.ids``: the token ids of its documents, each followed by ``end_id``, unsigned
      and two bytes wide if the vocabulary allows it, else four;
    * ``part-N.offsets``: 64-bit positions in that file at which documents start, and its end;
    * ``part-N.docs``: the 64-bit document ids.

    Returns the parts table, also saved as ``path/parts``: ``part``, ``width`` in bytes,
    ``docs``, ``tokens`` and ``base``, the number of ids in all parts before it (a prefix
    sum), which turns positions in a part into positions in the whole. NULL and empty texts
    hold only ``end_id``; a NULL ``doc_id`` comes last. An empty table gives no parts. A task
    that runs again replaces its files with equal ones.
    """
    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer_file), TaskContext.get().partitionId()
        end, sizes, ids = np.array([end_id], encode.dtype).tobytes(), [], []

        def write_ids(stream) -> None:
            for batch in batches:
                ids.append(batch.column(0).fill_null(NO_ID).to_numpy())
                for text in batch.column(1):
                    tokens = encode.encode(text.as_py())
                    stream.write(tokens + end)
                    sizes.append(len(tokens) // encode.dtype.itemsize + 1)

        name = f"{path}/part-{part:06d}"
        write_file(f"{name}.ids", write_ids)
        if sizes:
            offsets = np.cumsum([0, *sizes], dtype="<i8")
            write_file(f"{name}.offsets", lambda stream: stream.write(offsets.tobytes()))
            write_file(f"{name}.docs", lambda stream: stream.write(np.concatenate(ids).astype("<i8").tobytes()))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "width": pa.array([encode.dtype.itemsize], pa.int32()),
                "docs": [len(sizes)], "tokens": [int(offsets[-1])]})

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange(F.col("doc_id").asc_nulls_last())
               .sortWithinPartitions(F.col("doc_id").asc_nulls_last(), "text"))
    parts = pinned(ordered.mapInArrow(write_part, "part int, width int, docs long, tokens long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0))).write.parquet(f"{path}/parts")
    return docs.sparkSession.read.parquet(f"{path}/parts")


def map_documents(parts: DataFrame, path: str, columns: str,
                  describe: Callable[[np.ndarray], tuple]) -> DataFrame:
    """One row per document read from token files: ``doc_id``, ``start``, ``n_tokens`` and more.

    ``describe`` gets each document's ids, a view into the memory-mapped file, and returns
    the values of the further ``columns``. ``start`` counts the ids of all documents before it.
    """
    names = [c.split()[0] for c in columns.split(",")]

    def read_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for batch in batches for r in batch.itertuples()):
            name = f"{path}/part-{row.part:06d}"
            ids = _mapped(f"{name}.ids", f"<u{row.width}")
            offsets, docs = _mapped(f"{name}.offsets", "<i8"), _mapped(f"{name}.docs", "<i8")
            for i in range(0, len(docs), 10_000):
                at = offsets[i:i + 10_001]
                values = [describe(ids[a:b]) for a, b in zip(at[:-1], at[1:])]
                yield pd.DataFrame({
                    "doc_id": pd.array(docs[i:i + 10_000], "Int64"), "start": row.base + at[:-1],
                    "n_tokens": np.diff(at), **dict(zip(names, zip(*values)))
                }).assign(doc_id=lambda d: d.doc_id.mask(d.doc_id == NO_ID))

    spread = parts.repartition(max(1, parts.count()))
    return spread.mapInPandas(read_part, f"doc_id long, start long, n_tokens long, {columns}")


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    crc = 0
    for i in range(0, len(ids), BLOCK):
        crc = zlib.crc32(ids[i:i + BLOCK].astype("<u4").tobytes(), crc)
    return crc


def _mapped(path: str, dtype: str) -> np.ndarray:
    """A file as an array: memory-mapped where the file system is mounted, else read."""
    system, name = file_system(path)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(name, dtype, "r")
    with system.open_input_file(name) as stream:
        return np.frombuffer(stream.read_buffer(), dtype)


def digest_token_files(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write documents to new token files and return per document what the files hold.

    Columns: ``doc_id``, ``start``, ``n_tokens`` (with the end id) and ``ids_crc32``.
    """
    path = fresh_path(docs.sparkSession, "token-files")
    parts = write_token_files(docs, path, tokenizer_file)
    return map_documents(parts, path, "ids_crc32 long", lambda ids: (ids_crc32(ids),))


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Token files of the documents table, digested per document after reading them back."""
    return digest_token_files(spark.read.parquet(f"{root}/documents.parquet"), default_tokenizer())

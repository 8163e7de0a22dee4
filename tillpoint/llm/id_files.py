"""Token ids in compact files: fixed-size blocks of ids, cut into bit or byte planes, each plane compressed.

The high bytes of token ids hardly vary while the low ones look random. Storing all first bytes of a block,
then all second bytes, and so on lets Zstandard find the order in the former and leave the latter alone.

File: the bytes ``IDPLANES``; the compressed planes of every block; a compressed JSON index; its length as
eight little-endian bytes; ``IDPLANES`` again. The index has the plane kind, for every block its first byte,
number of ids, bytes per id and the plane sizes, and for every document its id and number of ids. A reader
can fetch one block without touching the others. A file without the closing bytes was never finished.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.llm.files import new_folder, read_files, write_file
from tillpoint.llm.tokens import WordEncoder
from tillpoint.llm.words import map_batches, slices
from tillpoint.session import shared_dir

MAGIC = b"IDPLANES"
SUFFIX = ".ids"
BLOCK_IDS = 1 << 16
FILE_IDS = 1 << 22
END_ID = 1


def to_planes(ids: np.ndarray, kind: str) -> list[bytes]:
    """The byte or bit planes of unsigned ids; only as many bytes per id as the largest needs."""
    width = max(1, (int(ids.max()).bit_length() + 7) // 8) if len(ids) else 1
    rows = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)[:, :width]
    if kind == "bit":
        rows = np.unpackbits(rows, axis=1, bitorder="little")
        return [p.tobytes() for p in np.packbits(rows.T, axis=1, bitorder="little")]
    return [p.tobytes() for p in rows.T]


def from_planes(planes: list[bytes], count: int, kind: str) -> np.ndarray:
    """The ids that ``to_planes`` took apart."""
    rows = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if kind == "bit":
        rows = np.packbits(np.unpackbits(rows, axis=1, bitorder="little")[:, :count].T, axis=1, bitorder="little").T
    full = np.zeros((count, 4), np.uint8)
    full[:, : len(rows)] = rows.T
    return full.view("<u4").reshape(-1)


def encode_file(doc_ids: list, sizes: list[int], ids: np.ndarray, kind: str = "byte") -> list[bytes]:
    """The parts of one file that holds these documents, ``sizes[i]`` ids each."""
    press = zstandard.ZstdCompressor(level=3)
    out, at, blocks = [MAGIC], len(MAGIC), []
    for start in range(0, len(ids), BLOCK_IDS):
        block = ids[start : start + BLOCK_IDS]
        planes = [press.compress(p) for p in to_planes(block, kind)]
        blocks.append([at, len(block), [len(p) for p in planes]])
        at += sum(map(len, planes))
        out += planes
    index = press.compress(json.dumps({"planes": kind, "blocks": blocks, "docs": doc_ids, "sizes": sizes}).encode())
    return [*out, index, len(index).to_bytes(8, "little"), MAGIC]


def decode_file(content: bytes) -> tuple[list, list[int], np.ndarray] | None:
    """What ``encode_file`` was given, or None for a file that was never finished."""
    if len(content) < 24 or content[-8:] != MAGIC:
        return None
    if content[:8] != MAGIC:
        raise ValueError("not a token id file")
    expand = zstandard.ZstdDecompressor()
    size = int.from_bytes(content[-16:-8], "little")
    index = json.loads(expand.decompress(content[-16 - size : -16]))
    ids = [np.zeros(0, np.uint32)]
    for at, count, lengths in index["blocks"]:
        ends = np.cumsum([at, *lengths]).tolist()
        ids.append(from_planes([expand.decompress(content[a:b]) for a, b in zip(ends, ends[1:])], count, index["planes"]))
    flat = np.concatenate(ids)
    if len(flat) != sum(index["sizes"]):
        raise ValueError("the blocks of a token id file do not add up to its documents")
    return index["docs"], index["sizes"], flat


def write_id_files(docs: DataFrame, folder: str, vocabulary: str, key: str = "doc_id", text: str = "text",
                   end: int | None = END_ID, planes: str = "byte") -> DataFrame:
    """Encode every text and write its ids in ascending ``key`` order; returns the manifest of files.

    The rows are dealt to tasks by key range, so files in (part, number) order hold the keys in order. Null
    texts are empty, null keys come first, rows of equal keys stay next to each other, an empty table gives
    no files. Other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = WordEncoder(vocabulary), TaskContext.get().partitionId(), 0
        keys, sizes, held, total = [], [], [], 0

        def flush() -> pa.RecordBatch:
            name = write_file(folder, SUFFIX, encode_file(keys, sizes, np.concatenate(held), planes))
            return pa.RecordBatch.from_pydict(
                {"file": [name], "part": [part], "number": [number], "n_docs": [len(keys)], "n_ids": [total]})

        for batch in batches:
            for rows in slices(batch, "text"):
                ids, starts = encoder.encode(rows.column("text"), end)
                keys += rows.column("key").to_pylist()
                sizes += np.diff(starts).tolist()
                held.append(ids)
                total += len(ids)
                if total >= FILE_IDS:
                    yield flush()
                    keys, sizes, held, total, number = [], [], [], 0, number + 1
        if keys:
            yield flush()

    shared_dir(docs.sparkSession)
    ordered = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key"))
    return map_batches(ordered, write, "file string, part long, number long, n_docs long, n_ids long").checkpoint()


def read_id_files(spark: SparkSession, folder: str, manifest: DataFrame, with_ids: bool = False) -> DataFrame:
    """One row per document of the files in ``manifest``: its key, where its ids start in the whole corpus,
    their number and CRC-32 (as little-endian 32-bit integers), and on demand the ids themselves.

    A file of the manifest that is missing, cut off or short of documents is an error. Other files are not read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, base, n_docs, content in zip(*(batch.column(c).to_pylist() for c in ("file", "base", "n_docs")), batch.column("content")):
                found = decode_file(content.as_buffer().to_pybytes())
                if not found or len(found[0]) != n_docs:
                    raise ValueError(f"token id file {name} does not hold the {n_docs} documents written to it")
                keys, sizes, ids = found
                ends = np.cumsum(sizes)
                raw = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
                starts = ends - sizes
                out = {
                    "doc_id": pa.array(keys, pa.int64()), "start": base + starts, "n_tokens": np.array(sizes, np.int64),
                    "ids_crc32": np.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())], np.int64)}
                if with_ids:
                    out["ids"] = pa.ListArray.from_arrays(np.append(starts, len(ids)).astype(np.int32), ids.astype(np.int32))
                yield pa.RecordBatch.from_pydict(out)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    # One row for each file, however many documents it has.
    order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    bases = manifest.select("file", "n_docs", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("base"))
    files = read_files(spark, folder, SUFFIX)
    missing = manifest.join(files.select("file"), "file", "left_anti").first()
    if missing:
        raise FileNotFoundError(f"token id file {missing.file} is missing from {folder}")
    return map_batches(files.join(F.broadcast(bases), "file").select("file", "base", "n_docs", "content"), read, schema)


def token_id_files(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Write all documents' ids to files of their own folder and read them back from there."""
    folder = new_folder(docs.sparkSession, "id-files")
    return read_id_files(docs.sparkSession, folder, write_id_files(docs, folder, vocabulary))

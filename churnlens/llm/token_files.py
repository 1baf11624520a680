"""Token IDs of a corpus, bit-packed into files that can be read from any position.

``write_tokens`` encodes documents and stores one long sequence of IDs, document
after document by ascending ID. Every ID takes the fewest bits that the
vocabulary needs, so ID number i of a block starts at bit i times that width:
numpy unpacks whole blocks at once, or just the few bytes around a position.

A folder has two Parquet tables. ``blocks`` has the packed IDs and which
documents they belong to; a block belongs to a slice and knows its offset there.
``slices`` says at which position of the whole sequence each slice starts.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Unicode white space, and ASCII marks but the apostrophe, which can start a contraction.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
MARKS = r"!-&(-/:-@\[-`{-~"
#: Parts that a byte-level tokenizer never joins: it splits before white space, and where letters or digits meet marks.
PARTS = re.compile(
    f"[{SPACE}]*[A-Za-z0-9]+(?=[{MARKS}'{SPACE}]|$)|[{SPACE}]*[{MARKS}]+(?=[A-Za-z0-9{SPACE}]|$)|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+"
)
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
#: Parts whose IDs a task remembers before it starts afresh; bounds its memory.
REMEMBERED = 1_000_000
#: IDs packed or unpacked at a time; a multiple of eight, so that each step fills whole bytes.
STEP = 1 << 16
#: Widths at which packed IDs are plain integers.
WHOLE = {8: "<u1", 16: "<u2", 32: "<u4"}
#: Stands for a missing document ID where IDs are compared.
NO_ID = -(2**63)
BLOCK = "slice int, start long, n_ids long, bits int, doc_ids array<long>, n_tokens array<long>, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """IDs one after the other, ``bits`` bits each, lowest bit first."""
    if bits in WHOLE:
        return ids.astype(WHOLE[bits]).tobytes()
    steps = (np.unpackbits(ids[i : i + STEP].astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little") for i in range(0, len(ids), STEP))
    return b"".join(np.packbits(x, bitorder="little").tobytes() for x in steps)


def unpack(packed: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` IDs from number ``first`` on; touches no other bytes."""
    if bits in WHOLE:
        return np.frombuffer(packed, WHOLE[bits], count, first * bits // 8).astype(np.uint32)
    data, out = np.frombuffer(packed, np.uint8), np.empty(count, np.uint32)
    for i in range(0, count, STEP):
        n, at = min(STEP, count - i), (first + i) * bits
        flags = np.unpackbits(data[at // 8 : -(-(at + n * bits) // 8)], bitorder="little")[at % 8 :][: n * bits]
        wide = np.zeros((n, 4), np.uint8)
        narrow = np.packbits(flags.reshape(n, bits), axis=1, bitorder="little")
        wide[:, : narrow.shape[1]] = narrow
        out[i : i + n] = wide.view("<u4").ravel()
    return out


class Encoder(dict):
    """The IDs of each part of a text, encoded when first met: parts repeat a lot."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names are ordinary text in a document
        setup = json.loads(definition)
        self.by_part = not setup["normalizer"] and BYTE_LEVEL.items() <= (setup["pre_tokenizer"] or {}).items()
        self.dtype = np.min_scalar_type(self.tokenizer.get_vocab_size() - 1)

    def __missing__(self, part: str) -> bytes:
        out = self[part] = self.encode(part)
        return out

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def ids(self, text: str) -> bytes:
        """A text's IDs in the narrowest integer type that holds the vocabulary."""
        if not self.by_part:
            return self.encode(text)
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, PARTS.findall(text)))


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """One encoder for each Python worker, which keeps what it remembers from task to task."""
    return Encoder(definition)


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0, block_ids: int = 1 << 16) -> None:
    """Encode ``docs`` (integer ``doc_id``, ``text``) and store their IDs in the new folder ``path``.

    ``tokenizer_file`` is a tokenizer of the ``tokenizers`` library, read here and
    sent to the tasks. ``end_id`` follows each document. A null or empty text has
    only that. Names of special tokens in a text are encoded as ordinary text.
    Rows that repeat an ID follow each other; rows without one come first. A block
    has whole documents with ``block_ids`` IDs or more, the last of a slice fewer.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    own = encoder(definition)
    dtype, bits = own.dtype, max(1, int(max(own.tokenizer.get_vocab_size() - 1, end_id)).bit_length())
    end = np.array([end_id], dtype).tobytes()

    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = [i / slices for i in range(1, slices)]
    order = F.coalesce("doc_id", F.lit(NO_ID))
    bounds = np.array((cuts and docs.agg(F.percentile_approx(order, cuts, 20 * slices + 10_000)).first()[0]) or [], np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(definition).ids
        for batch in batches:
            found = [ids(text.as_py() or "") + end for text in batch.column("text")]
            # an ID so frequent that it makes up several bounds may go to any slice between them
            doc_id = pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy(zero_copy_only=False)
            low, high = (np.searchsorted(bounds, doc_id, side) for side in ("left", "right"))
            number = low + np.array([zlib.crc32(x) for x in found], np.int64) % (high - low + 1)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "slice": number.astype(np.int32), "ids": pa.array(found, pa.binary())})

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, start, number = [], 0, 0, 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(x for _, x in held), dtype)
            row = (number, start, len(ids), bits, [d for d, _ in held], [len(x) // dtype.itemsize for _, x in held], pack(ids, bits))
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            return pa.record_batch([pa.array([x], kind) for x, kind in zip(row, kinds)], names=[x.split()[0] for x in BLOCK.split(", ")])

        for batch in batches:
            for doc_id, ids, number in zip(*(batch.column(c) for c in ("doc_id", "ids", "slice"))):
                number = number.as_py()
                held.append((doc_id.as_py(), ids.as_py()))
                size += len(held[-1][1]) // dtype.itemsize
                if size >= block_ids:
                    yield block()
                    held, size, start = [], 0, start + size
        if held:
            yield block()

    encoded = docs.mapInArrow(encode, "doc_id long, slice int, ids binary")
    encoded.repartitionById(slices, "slice").sortWithinPartitions("doc_id").mapInArrow(to_blocks, BLOCK).write.parquet(f"{path}/blocks")
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)  # one row per slice
    sizes = _blocks(spark, path).groupBy("slice").agg(F.sum("n_ids").alias("n_ids"))
    sizes.select("slice", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("first_id")).write.parquet(f"{path}/slices")


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BLOCK).parquet(f"{path}/blocks")


def _placed(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with their position in the whole sequence; there is one slice for each written partition."""
    slices = spark.read.schema("slice int, first_id long").parquet(f"{path}/slices")
    return _blocks(spark, path).join(F.broadcast(slices), "slice").withColumn("start", F.col("first_id") + F.col("start")).drop("slice", "first_id")


def _by_document(blocks: DataFrame, name: str, kind: str, arrow: pa.DataType, value: Callable[[np.ndarray], object]) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["n_tokens"], np.int64)
                ends = np.cumsum(counts)
                ids = unpack(row["packed"], row["bits"], 0, row["n_ids"])
                found = [value(ids[a:b]) for a, b in zip(ends - counts, ends)]
                yield pa.record_batch({"doc_id": pa.array(row["doc_ids"], pa.int64()), "start": row["start"] + ends - counts, "n_tokens": counts, name: pa.array(found, arrow)})

    return blocks.mapInArrow(split, f"doc_id long, start long, n_tokens long, {name} {kind}")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (IDs before it), ``n_tokens`` and ``ids``, its end ID included."""
    return _by_document(_placed(spark, path), "ids", "array<int>", pa.list_(pa.int32()), lambda ids: ids.astype(np.int32))


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_documents``, with the CRC-32 of the IDs as little-endian 32-bit integers in place of the IDs."""
    return _by_document(_placed(spark, path), "ids_crc32", "long", pa.int64(), lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def read_ids(spark: SparkSession, path: str, start: int, count: int) -> list[int]:
    """``count`` IDs of the whole sequence from position ``start`` on, fewer at its end. Reads only the blocks that hold them."""
    end = start + count
    rows = _placed(spark, path).where((F.col("start") < end) & (F.col("start") + F.col("n_ids") > start)).select("start", "n_ids", "bits", "packed")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first = max(start, row["start"])
                ids = unpack(row["packed"], row["bits"], first - row["start"], min(end, row["start"] + row["n_ids"]) - first)
                yield pa.record_batch({"first": pa.array([first], pa.int64()), "ids": pa.array([ids.astype(np.int32)], pa.list_(pa.int32()))})

    found = rows.mapInArrow(cut, "first long, ids array<int>").collect()  # no more than ``count`` IDs
    return [x for row in sorted(found) for x in row.ids]

"""Token ids of whole documents in fixed-width, bit-packed files.

A file is a Parquet table whose rows are blocks of consecutive documents, so
Spark commits it safely from many executors and any store can hold it. A
block has these columns:

- ``part``, ``block``: its place; ascending (part, block) is ascending doc_id
- ``part_start``: ids of this part before the block
- ``bits``: width of one id, the fewest bits that hold the vocabulary
- ``doc_ids`` and ``offsets``: document k has ids ``offsets[k]`` to ``offsets[k + 1]`` of the block
- ``packed``: the ids, least significant bit first, without gaps

Any range of ids is found by arithmetic and unpacked with NumPy, and Parquet's
statistics on ``first_doc`` and ``last_doc`` skip all blocks but the one asked for.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import texts

FILE_SCHEMA = (
    "part int, block int, part_start long, first_doc long, last_doc long, bits int, "
    "doc_ids array<long>, offsets array<long>, packed binary"
)
#: Distinct pieces that a worker remembers between texts before it starts afresh.
REMEMBERED = 600_000
#: New pieces that the tokenizer gets as one text.
_TOGETHER = 4096
#: A space before a visible character always starts a new token of a byte-level vocabulary.
_CUT = re.compile(r" (?=\S)")
_NOT_PLAIN = re.compile(r" (?:\s|$)")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Each id in ``bits`` bits, least significant first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    flags = (ids.astype(np.uint64)[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(flags.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` (exclusive), reading only the bytes that hold them."""
    if bits in (8, 16, 32):
        width = bits // 8
        return np.frombuffer(packed, f"<u{width}", end - start, start * width).astype(np.uint32)
    first = start * bits
    part = np.frombuffer(packed, np.uint8)[first // 8 : -(-end * bits // 8)]
    flags = np.unpackbits(part, bitorder="little")[first % 8 :][: (end - start) * bits].reshape(-1, bits)
    return flags @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


class PieceEncoder:
    """Encodes texts with a tokenizer, each distinct space-separated piece only once.

    The start of a text is remembered under its bytes, a piece after a space
    under its string, because the two have different ids.
    """

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        size = self.tokenizer.get_vocab_size()
        self.bits = max(1, (size - 1).bit_length())
        # Byte-level vocabularies write a space as Ġ.
        self.after_space = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str | bytes, int] = {}
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, pieces: list[str | bytes]) -> None:
        # Pieces that follow a space and hold none are encoded many at a time: each space starts the next one.
        simple = [p for p in pieces if isinstance(p, str) and " " not in p]
        other = [p for p in pieces if isinstance(p, bytes) or " " in p]
        self.index.update(zip(simple + other, range(len(self.index), len(self.index) + len(pieces)), strict=True))
        joined = [" " + " ".join(simple[i : i + _TOGETHER]) for i in range(0, len(simple), _TOGETHER)]
        plain = [p.decode() if isinstance(p, bytes) else " " + p for p in other]
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(joined + plain, add_special_tokens=False)]
        many = np.concatenate([self.ids[:0], *found[: len(joined)]])
        ends = np.append(np.flatnonzero(self.after_space[many]), len(many))[1:]
        lengths = np.array([len(ids) for ids in found[len(joined) :]], np.int64)
        ends = np.concatenate([ends, len(many) + np.cumsum(lengths)])
        self.bounds = np.concatenate([self.bounds, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, many, *found[len(joined) :]])

    def encode(self, batch: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the batch in order, ``end_id`` after each text, and where each text's ids start and end."""
        if len(self.index) > REMEMBERED:
            self._forget()
        pieces: list[str | bytes] = []
        counts = []
        for text in batch:
            parts = _CUT.split(text) if _NOT_PLAIN.search(text) else text.split(" ")
            pieces.append(parts[0].encode())
            pieces += parts[1:]
            counts.append(len(parts))
        fresh = [p for p in dict.fromkeys(pieces) if p not in self.index]
        if fresh:
            self._learn(fresh)
        at = np.fromiter(map(self.index.__getitem__, pieces), np.int64, len(pieces))
        lengths = self.bounds[at + 1] - self.bounds[at]
        ends = np.cumsum(lengths)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.bounds[at] - ends + lengths, lengths)]
        cuts = ends[np.cumsum(counts) - 1]
        return np.insert(ids, cuts, end_id), np.concatenate([[0], cuts + np.arange(1, len(batch) + 1)])


_ENCODERS: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    """The worker's own encoder, kept from task to task."""
    if path not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core already has a task
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


def write_token_files(docs: DataFrame, tokenizer_path: str, out: str, end_id: int = 0) -> None:
    """Encode every text of ``docs`` and write the packed ids to ``out`` in ascending ``doc_id`` order.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are not
    read. A null text is empty and gives the end id alone. Rows without an
    id come first. ``tokenizer_path`` must be readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, done = _encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for number, (batch, block) in enumerate(texts.text_blocks(batches)):
            ids, offsets = encoder.encode([block.text(i).decode() for i in range(len(block))], end_id)
            doc_ids = batch.column("doc_id").to_pylist()
            known = [d for d in doc_ids if d is not None]
            row = {
                "part": part, "block": number, "part_start": done, "first_doc": min(known, default=None),
                "last_doc": max(known, default=None), "bits": encoder.bits, "doc_ids": doc_ids,
                "offsets": offsets.tolist(), "packed": pack(ids, encoder.bits),
            }
            done += len(ids)
            yield pa.RecordBatch.from_pylist([row], schema=_ARROW_SCHEMA)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.parquet(out)


_ARROW_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("block", pa.int32()),
        ("part_start", pa.int64()),
        ("first_doc", pa.int64()),
        ("last_doc", pa.int64()),
        ("bits", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("offsets", pa.list_(pa.int64())),
        ("packed", pa.binary()),
    ]
)


def read_token_ids(spark: SparkSession, path: str, doc_id: int) -> list[int]:
    """The ids of one document, from the one block that holds it."""
    blocks = spark.read.parquet(path).where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id))
    found = blocks.where(F.array_contains("doc_ids", F.lit(doc_id).cast("long"))).first()
    if found is None:
        raise KeyError(doc_id)
    k = found["doc_ids"].index(doc_id)
    return unpack(bytes(found["packed"]), found["bits"], found["offsets"][k], found["offsets"][k + 1]).tolist()


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``, read from the files."""
    blocks = spark.read.schema(FILE_SCHEMA).parquet(path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                offsets = np.array(row["offsets"], np.int64)
                ids = unpack(row["packed"], row["bits"], 0, int(offsets[-1])).astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                n = len(sums)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * n, pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["part_start"] + offsets[:-1]), pa.array(np.diff(offsets)), pa.array(sums, pa.int64()),
                    ],
                    ["part", "doc_id", "in_part", "n_tokens", "ids_crc32"],
                )

    ends = F.col("part_start") + F.element_at("offsets", -1)
    parts = blocks.select("part", ends.alias("ids")).groupBy("part").agg(F.max("ids").alias("ids")).collect()
    sizes = {r["part"]: r["ids"] for r in parts}  # one number for each partition written
    before = np.cumsum([0, *[sizes[p] for p in sorted(sizes)]])
    offsets = spark.createDataFrame(
        [(p, int(b)) for p, b in zip(sorted(sizes), before[:-1], strict=True)], "part int, before long"
    )
    documents = blocks.mapInArrow(digest, "part int, doc_id long, in_part long, n_tokens long, ids_crc32 long")
    return documents.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("before") + F.col("in_part")).alias("start"), "n_tokens", "ids_crc32"
    )

"""Passages that already stand in an earlier document, found byte by byte over the whole corpus.

A byte goes when a string of ``length`` bytes around it also starts in a
document with a smaller id. The work is split by anchors (see
:mod:`basketlens.llm.anchors`): equal windows share an anchor, so

1. every task reports the anchors of its texts, and those that two
   different texts share anywhere are kept (most are not);
2. around these anchors the text is cut out, dealt by anchor, and a
   column-wise transform finds equal windows and their first document;
3. each document gets the windows back that an earlier one holds, and
   drops the bytes they cover.

An anchor that very many texts share leaves each block of texts once. If it has
very many different surroundings, these are cut into single windows, each dealt
by its own bytes, so that no task holds all of them. Of documents with one and
the same text only the first takes part; the others consist of repeats. Texts
are compressed while they are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.llm import texts
from basketlens.llm.anchors import GRAM, window_runs
from basketlens.llm.positional_bwt import first_owners
from basketlens.llm.tables import written

WINDOW_BYTES = 50
#: Tells texts apart whose rows share a ``doc_id``.
_NAME = "_name"
#: Surroundings of one anchor that are compared in one task; those of more crowded anchors are cut into windows.
CROWD = 50_000
#: Surroundings that a task transforms at once, beside those of one anchor.
TOGETHER = 100_000


def _named(docs: DataFrame) -> DataFrame:
    return docs.withColumn(_NAME, F.xxhash64(F.coalesce("text", F.lit(""))))


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` compressed, for a shuffle."""
    fields = [T.StructField("text", T.BinaryType()) if f.name == "text" else f for f in docs.schema]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor().compress
        for batch in batches:
            at = batch.schema.names.index("text")
            packed = [x if x is None else squeeze(x.encode()) for x in batch.column(at).to_pylist()]
            columns = [*batch.columns[:at], pa.array(packed, pa.binary()), *batch.columns[at + 1 :]]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(pack, T.StructType(fields))


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, a few hundred rows at a time, with their texts as they were."""
    expand = zstandard.ZstdDecompressor().decompress
    for whole in batches:
        for begin in range(0, whole.num_rows, 512):
            batch = whole.slice(begin, 512)
            at = batch.schema.names.index("text")
            plain = [x if x is None else expand(x).decode() for x in batch.column(at).to_pylist()]
            columns = [*batch.columns[:at], pa.array(plain, pa.string()), *batch.columns[at + 1 :]]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)


def _lists(values: np.ndarray, edges: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values))


def _shared(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct (key, id) pairs in order, whether another id has the key too, and whether the pair is a key's first."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new_key = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    distinct = new_key.copy()
    distinct[1:] |= ids[1:] != ids[:-1]
    keys, ids, new_key = keys[distinct], ids[distinct], new_key[distinct]
    shared = ~new_key
    shared[:-1] |= ~new_key[1:]
    return keys, ids, shared, new_key


def shared_anchors(docs: DataFrame, length: int) -> DataFrame:
    """``_name`` and ``keys``: the anchors of each text that some other text has too."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in texts.text_blocks(batches):
            runs = window_runs(block, length)
            names = np.asarray(batch.column(_NAME))[runs.text]
            keys, names, shared, first = _shared(runs.keys, names)
            # One text of the block speaks for each anchor; those that meet here need no one else to.
            for known, chosen in ((False, first), (True, shared)):
                bucket = (keys[chosen] % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                found, heads = np.unique(bucket[order], return_index=True)
                edges = np.append(heads, len(order))
                lists = [_lists(x[chosen][order].view(np.int64), edges) for x in (keys, names)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array([known] * len(found), pa.bool_()), *lists], ["bucket", "known", "keys", "names"]
                )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, names = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in batches:
            known = batch.column("known")
            sure, open_ = batch.filter(known), batch.filter(pc.invert(known))
            yield pa.RecordBatch.from_arrays([sure.column(c).flatten() for c in ("names", "keys")], [_NAME, "key"])
            keys.append(np.asarray(open_.column("keys").flatten()))
            names.append(np.asarray(open_.column("names").flatten()))
        own_keys, own_names, shared, _ = _shared(np.concatenate(keys), np.concatenate(names))
        yield pa.RecordBatch.from_arrays([pa.array(own_names[shared]), pa.array(own_keys[shared])], [_NAME, "key"])

    reported = docs.mapInArrow(report, "bucket int, known boolean, keys array<long>, names array<long>")
    met = reported.repartition(buckets, "bucket").mapInArrow(meet, f"{_NAME} long, key long")
    return met.groupBy(_NAME).agg(F.collect_set("key").alias("keys"))


def _passages(docs: DataFrame, length: int) -> DataFrame:
    """The text around each shared anchor: one row per run of windows; the anchor stands ``lead`` bytes into ``context``."""
    firsts = docs.groupBy(_NAME).agg(F.min("doc_id").alias("doc_id"))
    together = _packed(docs).join(firsts.join(shared_anchors(docs, length), _NAME), ["doc_id", _NAME])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in texts.text_blocks(_unpacked(batches)):
            runs = window_runs(block, length)
            lists = batch.column("keys")
            owner = np.repeat(np.arange(len(block)), np.asarray(pc.list_value_length(lists)))
            own = texts.mix(np.arange(1, len(block) + 1, dtype=np.uint64))
            wanted = np.unique(np.asarray(lists.flatten()).view(np.uint64) ^ own[owner])
            marked = runs.keys ^ own[runs.text]
            place = np.minimum(np.searchsorted(wanted, marked), len(wanted) - 1)
            runs = runs.take(wanted[place] == marked)
            ends = runs.starts + runs.sizes + length - 1
            blob = block.data.tobytes()
            context = [blob[a:b] for a, b in zip(runs.starts.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.asarray(batch.column("doc_id"))[runs.text]),
                    pa.array(np.asarray(batch.column(_NAME))[runs.text]),
                    pa.array(runs.starts - block.bounds[runs.text]),
                    pa.array(runs.leads, pa.int32()),
                    pa.array(runs.keys.view(np.int64)),
                    pa.array(context, pa.binary()),
                ],
                ["doc_id", _NAME, "start", "lead", "anchor", "context"],
            )

    return together.mapInArrow(cut, f"doc_id long, {_NAME} long, start long, lead int, anchor long, context binary")


def _spread(passages: DataFrame, length: int, crowd: int) -> DataFrame:
    """``passages`` with those of anchors that have more than ``crowd`` different ones cut into single windows, each its own anchor."""
    busy = written(
        passages.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > crowd).select("anchor"), "busy_anchors"
    )
    # Copies of one surrounding meet as a single row, so only different ones make a crowd.
    different = passages.join(busy, "anchor", "left_semi").select("anchor", _code().alias("code")).distinct()
    crowded = written(
        different.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > crowd).select("anchor", F.lit(True).alias("crowded")),
        "crowded_anchors",
    )
    windows = F.sequence(F.lit(0), F.octet_length("context") - length)
    shift = F.explode(F.when(F.col("crowded"), windows).otherwise(F.array(F.lit(-1))))
    window = F.substring("context", F.col("shift") + 1, F.lit(length))
    single = F.col("shift") >= 0
    return passages.join(crowded, "anchor", "left").select("*", shift.alias("shift")).select(
        "doc_id",
        _NAME,
        (F.col("start") + F.greatest("shift", F.lit(0))).alias("start"),
        F.when(single, 0).otherwise(F.col("lead")).alias("lead"),
        F.when(single, F.xxhash64(window)).otherwise(F.col("anchor")).alias("anchor"),
        F.when(single, window).otherwise(F.col("context")).alias("context"),
    )


def _code() -> Column:
    """Names a surrounding and where its anchor stands."""
    return F.xxhash64("context", "lead")


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each ``code`` of a group of batches, with its smallest ``doc_id``."""
    held: list[pa.RecordBatch] = []

    def merged() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        code, owner = np.asarray(rows.column("code")), np.asarray(rows.column("doc_id"))
        order = np.lexsort((owner, code))
        first = np.concatenate([[True], code[order][1:] != code[order][:-1]])
        return rows.take(pa.array(order[first])).combine_chunks().to_batches()[0]

    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) > 400_000:
            yield merged()
            held = []
    if sum(x.num_rows for x in held):
        yield merged()


def _whole_anchors(batches: Iterator[pa.RecordBatch], together: int) -> Iterator[pa.RecordBatch]:
    """Distinct rows of batches sorted by anchor, some ``together`` at a time, the rows of an anchor never apart."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) <= together:
            continue
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]  # far less than a chunk can hold
        anchors = np.asarray(rows.column("anchor"))
        end = int(np.flatnonzero(anchors == anchors[-1])[0])
        if end:
            yield from _distinct(iter([rows.slice(0, end)]))
        held = list(_distinct(iter([rows.slice(end)])))
    if held:
        yield from _distinct(iter([pa.Table.from_batches(held).combine_chunks().to_batches()[0]]))


def _first_documents(passages: DataFrame, length: int, together: int) -> DataFrame:
    """For each distinct surrounding (``code``) the first document of each of its windows."""
    some = passages.select("doc_id", "lead", "anchor", "context", _code().alias("code"))
    alone = some.mapInArrow(_distinct, some.schema)
    most = length  # an anchor lies less than a window after the first window's start

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_anchors(batches, together):
            n = rows.num_rows
            context = rows.column("context").cast(pa.large_binary())
            bounds = np.frombuffer(context.buffers()[1], np.int64)[context.offset : context.offset + n + 1]
            data, sizes = np.frombuffer(context.buffers()[2], np.uint8), np.diff(bounds)
            starts = most - np.asarray(rows.column("lead")).astype(np.int64)
            columns = np.zeros((int((starts + sizes).max()), n), np.uint8)
            for a in range(0, n, 10_000):
                b = min(n, a + 10_000)
                string = np.repeat(np.arange(a, b), sizes[a:b])
                columns[np.arange(bounds[a], bounds[b]) - bounds[string] + starts[string], string] = data[bounds[a] : bounds[b]]
            edges = np.concatenate([[0], np.cumsum(sizes - length + 1)])
            first = np.zeros(edges[-1], np.int64)
            owners = np.asarray(rows.column("doc_id"))
            for begin, strings, owner in first_owners(columns, owners, length, starts, starts + sizes):
                first[edges[strings] + begin - starts[strings]] = owner
            yield pa.RecordBatch.from_arrays([rows.column("code"), _lists(first, edges)], ["code", "first"])

    dealt = alone.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(transform, "code long, first array<long>")


def text_copies(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``_name`` of every text that an earlier document has as a whole."""
    named = docs.select("doc_id", _NAME, F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("name"))
    first = named.groupBy("name").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    several = first.where("first < last").select("name", "first")
    return named.join(several, "name").where("doc_id > first").select("doc_id", _NAME).distinct()


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``_name``, ``starts`` and ``masks``: bit j of a mask is set if an earlier document has the window at start + j.

    Of equal texts only the first is looked at.
    """
    passages = _spread(written(_passages(docs, length), "shared_passages"), length, CROWD)
    places = passages.select("doc_id", _NAME, "start", _code().alias("code"))
    found = places.join(_first_documents(passages, length, TOGETHER), "code").select("doc_id", _NAME, "start", "first")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, ids = batch.column("first"), np.asarray(batch.column("doc_id"))
            sizes = np.asarray(pc.list_value_length(lists)).astype(np.int64)
            row = np.repeat(np.arange(len(ids)), sizes)
            bit = np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]
            earlier = np.asarray(lists.flatten()) < ids[row]
            mask = np.zeros(len(ids), np.int64)
            np.bitwise_or.at(mask, row[earlier], np.int64(1) << bit[earlier])
            keep = pa.array(mask != 0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", _NAME, "start")), pa.array(mask)], ["doc_id", _NAME, "start", "mask"]
            ).filter(keep)

    marked = found.mapInArrow(mark, f"doc_id long, {_NAME} long, start long, mask long")
    return marked.groupBy("doc_id", _NAME).agg(F.collect_list("start").alias("starts"), F.collect_list("mask").alias("masks"))


_FIGURES = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _apply(docs: DataFrame, length: int, with_text: bool) -> DataFrame:
    """All columns of ``docs`` with the text that is left, or ``doc_id`` and ``_FIGURES``."""
    known = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    known = _named(known)
    copies = written(text_copies(known), "text_copies")
    found = repeated_windows(known, length).select(
        F.col("doc_id").alias("_doc"), F.col(_NAME).alias("_text"), F.col("starts").alias("_starts"), F.col("masks").alias("_masks"), F.lit(False).alias("_copy")
    )
    nothing = F.lit(None).cast("array<long>")
    found = found.union(copies.select("doc_id", _NAME, nothing, nothing, F.lit(True)))
    source = docs if with_text else docs.select("doc_id", "text")
    packed = _packed(_named(source))
    same = (packed["doc_id"] == found["_doc"]) & (packed[_NAME] == found["_text"])
    both = packed.join(found, same, "left").drop("_doc", "_text", _NAME)
    kept = [source.schema[c] for c in (source.columns if with_text else ["doc_id"])]
    schema = kept if with_text else [*kept, *T._parse_datatype_string(_FIGURES).fields]

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in texts.text_blocks(_unpacked(batches)):
            removed = np.zeros(len(block.data) + 1, np.int64)
            lists, masks = batch.column("_starts"), batch.column("_masks")
            owner = np.repeat(np.arange(len(block)), np.asarray(pc.fill_null(pc.list_value_length(lists), 0)))
            starts, masks = np.asarray(lists.flatten(), np.int64) + block.bounds[owner], np.asarray(masks.flatten(), np.int64)
            for bit in range(length):
                begin = starts[(masks >> bit) & 1 == 1] + bit
                np.add.at(removed, begin, 1)
                np.add.at(removed, begin + length, -1)
            whole = np.asarray(pc.fill_null(batch.column("_copy"), False)) & (np.diff(block.bounds) >= length)
            gone = (np.cumsum(removed[:-1]) > 0) | np.repeat(whole, np.diff(block.bounds))
            parts = [gone[a:b] for a, b in zip(block.bounds[:-1], block.bounds[1:], strict=True)]
            left = [
                block.data[a:b][~part].tobytes()
                for a, b, part in zip(block.bounds[:-1], block.bounds[1:], parts, strict=True)
            ]
            columns = [batch.column(f.name) for f in kept]
            if with_text:
                at = [f.name for f in kept].index("text")
                cut = [x.decode(errors="ignore") if part.any() else None for x, part in zip(left, parts, strict=True)]
                columns[at] = pc.coalesce(pa.array(cut, columns[at].type), columns[at])
            else:
                columns += [
                    pa.array(np.diff(block.bounds)),
                    pa.array([int(part.sum()) for part in parts], pa.int64()),
                    pa.array([int(part[:1].sum() + (part[1:] & ~part[:-1]).sum()) for part in parts], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in left]),
                ]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in schema])

    return both.mapInArrow(drop, T.StructType(schema))


def remove_repeats(docs: DataFrame, length: int = WINDOW_BYTES) -> DataFrame:
    """``docs`` with the passages that an earlier document holds cut out of ``text``; all columns and rows stay.

    Where a cut goes through a character, its other half goes too. ``docs``
    needs an integer ``doc_id`` and ``text``. Null texts stay null; texts
    shorter than ``length`` bytes and rows without an id lose nothing. Rows
    that share an id do not count as earlier than each other.
    """
    return _apply(docs, length, with_text=True)


def measure_repeats(docs: DataFrame, length: int = WINDOW_BYTES) -> DataFrame:
    """What :func:`remove_repeats` cuts: ``n_bytes`` before, ``n_removed``, ``n_spans`` (runs) and ``kept_sha256`` per ``doc_id``.

    A null text counts as empty.
    """
    return _apply(docs, length, with_text=False)

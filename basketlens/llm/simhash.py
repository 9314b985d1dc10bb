"""Near-duplicate documents by SimHash and vantage-point search.

A fingerprint has 64 bits, each set when most word shingles have it set in
their hash. Documents whose fingerprints differ in a few bits are linked.

Links are searched among distinct fingerprints. Two that differ in at most r
of 64 bits agree entirely in one of r + 1 bands, so each band's value names a
shard and no link crosses all of them. Within a shard, vantage-point trees
over all 64 bits split the points at the median distance; by the triangle
bound only points within r of the boundary are searched on both sides. A
shard too large for one task is split in the same way by Spark beforehand.
A shard reports each point's link to its cluster, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm import texts
from basketlens.llm.components import connected_components
from basketlens.llm.tables import written
from basketlens.llm.texts import TextBlock

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Points that a tree leaf compares directly.
LEAF = 1024
#: Distinct fingerprints in one search group; larger shards are split once more by distance.
GROUP_POINTS = 20_000
#: Rounds of such splits; only points within a few bits of each other are still together after them.
MAX_SPLITS = 16


def block_fingerprints(block: TextBlock, shingle: int) -> np.ndarray:
    """Unsigned 64-bit SimHash of each text over its lower-cased ``shingle``-word runs (a shorter text: all its words)."""
    words = texts.spans(block, texts.NOT_SPACE)
    n, total = len(block), len(words.starts)
    out = np.zeros(n, np.uint64)
    if not total:
        return out
    # One space after each word, whatever separated them.
    keep = texts.NOT_SPACE[block.data]
    spaced = words.ends[words.ends < len(keep)]
    gaps = ~keep[spaced]
    keep[spaced] = True
    place = np.concatenate([[0], np.cumsum(keep)])
    joined = texts.LOWER[block.data]
    joined[spaced[gaps]] = 32
    joined = joined[keep].tobytes()
    counts = np.bincount(words.text, minlength=n)
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    first_word = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(n), shingles)
    begin = np.arange(len(owner)) - (np.cumsum(shingles) - shingles)[owner] + first_word[owner]
    end = np.minimum(begin + shingle, first_word[owner] + counts[owner]) - 1
    starts, ends = place[words.starts[begin]].tolist(), (place[words.ends[end] - 1] + 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)), np.uint64, len(owner))
    filled = np.flatnonzero(shingles)
    edges = (np.cumsum(shingles) - shingles)[filled]
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.add.reduceat(bits, edges, axis=0, dtype=np.int32)
    most = (2 * ones > shingles[filled, None]).astype(np.uint8)
    out[filled] = np.packbits(most, axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every document; null and wordless texts have 0."""
    slim = docs.select("doc_id", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in texts.text_blocks(batches):
            prints = block_fingerprints(block, shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)], ["doc_id", "fingerprint"])

    return slim.mapInArrow(measure, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the clusters of each pair; a cluster's label is its smallest member."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while (label[label] != label).any():
            label[:] = label[label]


def cluster_points(points: np.ndarray, radius: int) -> np.ndarray:
    """For each distinct 64-bit point the index of the first point reachable over steps of ``radius`` bits or fewer."""
    label = np.arange(len(points))
    todo = [label.copy()]
    while todo:
        members = todo.pop()
        own = points[members]
        if len(members) > LEAF:
            far = np.bitwise_count(own ^ own[len(own) // 2]).astype(np.int64)
            middle = int(np.median(far))
            near, rest = members[far <= middle + radius], members[far > middle]
            if len(near) < 0.9 * len(members) and len(rest):
                todo += [near, rest]
                continue
        for i in range(0, len(members), 256):
            a, b = np.nonzero(np.bitwise_count(own[i : i + 256, None] ^ own[None, i:]) <= radius)
            _join(label, members[i + a], members[i + b])
    return label


def _shard(fingerprint: Column, radius: int) -> Column:
    """The ``radius + 1`` bands of a fingerprint, one row each; equal bands name one shard."""
    width = -(-64 // (radius + 1))
    bands = [
        F.struct(
            F.lit(band).alias("band"),
            F.shiftrightunsigned(fingerprint, band * width).bitwiseAND((1 << width) - 1).alias("value"),
        )
        for band in range(radius + 1)
    ]
    return F.explode(F.array(*bands))


def _oversized(points: DataFrame, radius: int, group_points: int) -> DataFrame:
    """Split shards of more than ``group_points`` at the median distance to one of their points, again and again.

    A shard stays whole once a split would leave nine tenths of it together:
    its points are then nearly all within a few bits of each other.
    """
    cell, finished = ["shard", "cell"], []
    for depth in range(MAX_SPLITS):
        by_hash = F.xxhash64("fingerprint", F.lit(depth))
        sizes = points.groupBy(*cell).agg(F.count("*").alias("n"), F.min_by("fingerprint", by_hash).alias("vantage"))
        large = written(sizes.where(F.col("n") > group_points), "vantage_points")
        if large.isEmpty():
            break
        far = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("vantage")))
        inside = written(points.join(large, cell).withColumn("far", far), "vantage_cells")
        middle = inside.groupBy(*cell).agg(F.percentile_approx("far", 0.5).alias("middle"))
        near = F.col("far") <= F.col("middle") + radius
        useful = inside.join(middle, cell).groupBy(*cell, "middle").agg(F.avg(near.cast("int")).alias("share"))
        useful = written(useful.where("share < 0.9").select(*cell, "middle"), "vantage_splits")
        finished.append(points.join(useful, cell, "left_anti"))
        sides = F.array_compact(
            F.array(F.when(near, F.lit("0")), F.when(F.col("far") > F.col("middle"), F.lit("1")))
        )
        split = inside.join(useful, cell).withColumn("side", F.explode(sides))
        points = written(
            split.select("fingerprint", "node", "shard", F.concat("cell", "side").alias("cell")), "vantage_cells"
        )
    for part in finished:
        points = points.unionByName(part)
    return points


def find_links(prints: DataFrame, radius: int = MAX_BITS, group_points: int = GROUP_POINTS) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``node`` whose distinct ``fingerprint`` differ in at most ``radius`` bits."""
    points = prints.select("fingerprint", "node", _shard(F.col("fingerprint"), radius).alias("shard"))
    points = _oversized(points.withColumn("cell", F.lit("")), radius, group_points)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Groups arrive sorted; a group that runs on is held back until its last row is there."""
        held: list[pd.DataFrame] = []

        def clusters(frame: pd.DataFrame) -> pd.DataFrame:
            order = frame["group"].to_numpy()
            edges = np.flatnonzero(np.concatenate([[True], order[1:] != order[:-1], [True]]))
            points, nodes = frame["fingerprint"].to_numpy().view(np.uint64), frame["node"].to_numpy()
            heads, tails = [], []
            size = np.diff(edges)
            for n in np.unique(size[(size > 1) & (size <= 16)]):  # small groups of one size together
                rows = edges[:-1][size == n][:, None] + np.arange(n)
                for i in range(n - 1):
                    for j in range(i + 1, n):
                        close = np.bitwise_count(points[rows[:, i]] ^ points[rows[:, j]]) <= radius
                        heads.append(nodes[rows[close, i]])
                        tails.append(nodes[rows[close, j]])
            for k in np.flatnonzero(size > 16):
                part = slice(edges[k], edges[k + 1])
                label = cluster_points(points[part], radius)
                moved = label != np.arange(len(label))
                heads.append(nodes[part][label[moved]])
                tails.append(nodes[part][moved])
            none = nodes[:0]
            return pd.DataFrame({"a": np.concatenate([none, *heads]), "b": np.concatenate([none, *tails])})

        for frame in frames:
            if not len(frame):
                continue
            last = frame["group"].iloc[-1]
            cut = int(np.flatnonzero(frame["group"].to_numpy() != last)[-1]) + 1 if frame["group"].iloc[0] != last else 0
            if cut or (held and held[0]["group"].iloc[0] != last):
                yield clusters(pd.concat([*held, frame.iloc[:cut]]))
                held = []
            held.append(frame.iloc[cut:])
        if held:
            yield clusters(pd.concat(held))

    group = F.concat_ws("/", F.col("shard.band"), F.col("shard.value"), "cell")
    dealt = points.select(group.alias("group"), "fingerprint", "node").repartition("group").sortWithinPartitions("group")
    node_type = prints.schema["node"].dataType.simpleString()
    return dealt.mapInPandas(search, f"a {node_type}, b {node_type}")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` reachable over links.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Rows
    without an id belong to no group and have a null ``component_id``. Null, empty and wordless texts share fingerprint 0 and so one
    group. Repeated rows fall in one group and keep one output row each.
    """
    prints = written(fingerprints(docs, shingle), "fingerprints")
    distinct = written(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct_fingerprints")
    groups = connected_components(find_links(distinct, radius))
    named = distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, "fingerprint", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )

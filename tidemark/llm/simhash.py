"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Fingerprints that differ in at most `MAX_BITS` bits are linked, and all links are found exactly:

* Of two such fingerprints, at least one 32-bit half differs in at most `MAX_BITS // 2` bits. There is a tree
  for each half, so that its triangle bounds are tighter than those of whole fingerprints.
* A node of a tree holds a vantage point and a cut. Fingerprints farther from the point than the cut go to
  one branch, those within the cut plus the search radius to the other. A pair within the radius is so always
  together in one branch, and fingerprints near the boundary are in both.
* The upper nodes come from a bounded sample and deal all fingerprints to shards. Each shard goes
  on splitting in the same way, until few enough are left to compare each with each.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import free_name, written
from tidemark.llm.text_arrays import is_space, text_bytes, text_slices, word_spans

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Bytes of text whose shingles are hashed at once.
SLICE_BYTES = 1 << 19
#: Fingerprints that the driver sees to lay out the shards.
SAMPLE_ROWS = 50_000
#: Aimed at for each shard; with more than SAMPLE_ROWS / 32 shards they become larger instead.
SHARD_ROWS = 20_000
#: Fingerprints that are compared each with each.
LEAF_ROWS = 512

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
HALVES = (np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF00000000))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def simhashes(texts: pa.Array) -> np.ndarray:
    """64-bit fingerprints: a bit is 1 if it is set in over half of the hashes of the text's shingles."""
    data, bounds = text_bytes(texts)
    data = _LOWER[data]
    space = is_space(data)
    starts, ends, first = word_spans(space, bounds)
    # Words with one space behind each: a shingle is then a slice.
    sizes = ends - starts
    at = np.cumsum(sizes + 1) - sizes - 1
    joined = np.full(int(sizes.sum()) + len(sizes), 32, np.uint8)
    joined[np.arange(int(sizes.sum())) + np.repeat(np.arange(len(sizes)), sizes)] = data[~space]
    words = np.diff(first)
    of = np.repeat(np.arange(len(words)), words)
    last = np.minimum(np.arange(len(of)) + SHINGLE_WORDS, first[of + 1]) - 1
    whole = (last - np.arange(len(of)) == SHINGLE_WORDS - 1) | (np.arange(len(of)) == first[of])
    begin, end, of = at[whole], (at + sizes)[last[whole]], of[whole]
    view, digest = memoryview(joined), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(view[a:b], SEED) for a, b in zip(begin.tolist(), end.tolist())), np.uint64, len(of))
    found = np.zeros(len(words), np.uint64)
    if len(of):
        rows = np.flatnonzero(words)
        counts = np.bincount(of, minlength=len(words))[rows]
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        cuts = np.searchsorted(of, rows)
        sums = np.add.reduceat(bits, cuts, axis=0, dtype=np.int32)
        found[rows] = np.packbits(2 * sums > counts[:, None], axis=1, bitorder="little").view("<u8").ravel()
    return found


def fingerprints(documents: DataFrame) -> DataFrame:
    """The fingerprint of every whole text, as a signed 64-bit number, behind the other columns; 0 without any word."""
    others = [x for x in documents.columns if x != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE_BYTES):
            found = pa.array(simhashes(batch.column("text")).view(np.int64))
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), found], [*others, "fingerprint"])

    return documents.mapInArrow(run, ", ".join(f"{x} bigint" for x in [*others, "fingerprint"]))


@dataclass
class Node:
    mask: np.uint64
    point: np.uint64
    cut: int
    radius: int
    near: "Node | int | None" = None
    far: "Node | int | None" = None

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which points belong to the near and to the far branch; those at the boundary belong to both."""
        away = np.bitwise_count((points ^ self.point) & self.mask)
        return away <= self.cut + self.radius, away > self.cut


def best_node(points: np.ndarray, half: np.uint64, chance: np.random.Generator) -> Node | None:
    """The vantage point and cut whose larger branch is smallest; None if no cut leaves out a tenth of the points."""
    best, least = None, 0.9 * len(points)
    sample = chance.choice(points, min(len(points), 2000), replace=False)
    scale = len(points) / len(sample)
    for point in chance.choice(sample, min(len(sample), 6), replace=False):
        for mask, radius in ((half, MAX_BITS // 2), (ALL, MAX_BITS)):
            away = np.bincount(np.bitwise_count((sample ^ point) & mask), minlength=70)
            upto = np.cumsum(away)
            for cut in range(60):
                larger = max(upto[cut + radius], upto[-1] - upto[cut]) * scale
                if larger < least:
                    best, least = Node(mask, point, cut, radius), larger
    return best


def grow(points: np.ndarray, half: np.uint64, leaf_rows: int, shards: list[int]) -> Node | int:
    """A tree whose leaves are shard numbers; `shards` counts them."""
    node = best_node(points, half, np.random.default_rng(len(points))) if len(points) > leaf_rows else None
    if node is None:
        shards[0] += 1
        return shards[0] - 1
    near, far = node.branches(points)
    node.near, node.far = grow(points[near], half, leaf_rows, shards), grow(points[far], half, leaf_rows, shards)
    return node


def deal(tree: Node | int, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, its points) for all points."""
    if isinstance(tree, int):
        yield tree, points
    elif len(points):
        near, far = tree.branches(points)
        yield from deal(tree.near, points[near])
        yield from deal(tree.far, points[far])


def linked(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compare each with each: (point, smallest point it is connected to), where they differ."""
    points = np.sort(points)
    roots = np.arange(len(points))
    while True:
        before = roots.copy()
        for at in range(0, len(points), LEAF_ROWS):
            close = np.bitwise_count(points[at : at + LEAF_ROWS, None] ^ points) <= MAX_BITS
            if at == 0 and len(points) <= LEAF_ROWS and close.sum() == len(points):
                return points[:0], points[:0]
            roots[at : at + LEAF_ROWS] = np.where(close, roots, len(points)).min(axis=1)
        roots = roots[roots]
        if (roots == before).all():
            own = roots != np.arange(len(points))
            return points[own], points[roots[own]]


def search(points: np.ndarray, half: np.uint64) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all points of a shard that are connected by pairs with a close `half`."""
    node = best_node(points, half, np.random.default_rng(len(points))) if len(points) > LEAF_ROWS else None
    if node is None:
        yield linked(points)
    else:
        for own in node.branches(points):
            yield from search(points[own], half)


def close_pairs(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column fingerprint, no repeats) within `MAX_BITS` bits."""
    total = distinct.count()
    part = min(1.0, SAMPLE_ROWS / max(total, 1))
    limit = F.lit(int(part * (1 << 53)))
    chosen = distinct.where(F.shiftrightunsigned(F.xxhash64("fingerprint"), 11) < limit).limit(2 * SAMPLE_ROWS)
    sample = np.array([x.fingerprint for x in chosen.collect()], np.int64).view(np.uint64)
    shards = [0]
    trees, ends = [], []
    for half in HALVES:
        trees.append(grow(sample, half, max(32, int(SHARD_ROWS * part)), shards))
        ends.append(shards[0])

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("fingerprint").to_numpy().view(np.uint64)
            for tree in trees:
                for shard, own in deal(tree, points):
                    if len(own):
                        columns = [pa.array(np.full(len(own), shard, np.int32)), pa.array(own.view(np.int64))]
                        yield pa.RecordBatch.from_arrays(columns, ["shard", "fingerprint"])

    def in_shard(key: tuple, table: pa.Table) -> pa.Table:
        points = table.column("fingerprint").to_numpy().view(np.uint64)
        half = HALVES[0 if key[0].as_py() < ends[0] else 1]
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*search(points, half)))
        return pa.table({"a": a, "b": b})

    dealt = distinct.select("fingerprint").mapInArrow(to_shards, "shard int, fingerprint bigint")
    return dealt.groupBy("shard").applyInArrow(in_shard, "a bigint, b bigint")


def shared_groups(own: DataFrame, key: Column) -> DataFrame:
    """(fingerprint, component_id: the smallest `key` of its group) for groups of several rows."""
    groups = written(own.groupBy("fingerprint").agg(F.min(key).alias("first_id"), F.count("*").alias("rows")), "groups")
    roots = connected_components(close_pairs(groups)).withColumnRenamed("node", "fingerprint")
    rooted = groups.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    rooted = written(rooted, "rooted")
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.sum("rows").alias("rows"))
    least = written(least.where("rows > 1").drop("rows"), "least")
    return written(rooted.join(least, "root").select("fingerprint", "component_id"), "shared")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose fingerprints are connected by links of at most `MAX_BITS` differing bits.

    Returns doc_id, fingerprint (16 hexadecimal digits), component_id (the smallest doc_id of the group).
    A text without words has fingerprint 0, which links like any other. Rows with a NULL doc_id are grouped too;
    component_id is NULL only where the whole group has no id.
    """
    own = written(fingerprints(documents.select("doc_id", "text")), "fingerprints")
    shared = shared_groups(own, F.col("doc_id"))
    found = own.join(shared.withColumn("grouped", F.lit(True)), "fingerprint", "left")
    return found.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """Exactly one document of each group, with all columns: the one with the smallest doc_id.

    Rows without a doc_id come after all others. Among rows that share an id a hash of the whole row decides.
    """
    name = free_name(documents, "row_hash")
    tied = documents.withColumn(name, F.xxhash64(*documents.columns))
    own = written(fingerprints(tied.select("doc_id", F.col(name).alias("row_hash"), "text")), "fingerprints")
    row = F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)), F.col("row_hash"))
    found = own.join(shared_groups(own, row), "fingerprint")
    # Fewer documents go than stay, so the ones that go are the smaller side of the join.
    keys = found.groupBy("doc_id", "row_hash").agg(F.max(row == F.col("component_id")).alias("first"), F.count("*").alias("rows"))
    gone = written(keys.where("not first or rows > 1"), "gone")

    def same(other: DataFrame) -> Column:
        return tied["doc_id"].eqNullSafe(other["doc_id"]) & (tied[name] == other["row_hash"])

    # Of wholly equal rows all go at first, and one comes back.
    equal = gone.where("first")
    back = tied.join(equal, same(equal), "left_semi").dropDuplicates(["doc_id", name])
    return tied.join(gone, same(gone), "left_anti").union(back).drop(name)

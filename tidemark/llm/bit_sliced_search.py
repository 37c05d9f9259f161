"""Exact top-k search by inner product with a bit-sliced index.

Components are quantised to whole numbers. For a block of vectors the index holds one bitmap per
component and binary digit. The scores of a query are sums of such bitmaps: adders of three
bitmaps of equal weight leave one of that weight and one of twice the weight, until each digit
of the scores is one bitmap. The best rows are then found from the highest digit
downward, and rows that tie at the boundary are resolved by their id.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import written

#: Vectors of an index block; its bitmaps take about 100 bytes a vector.
BLOCK_ROWS = 1 << 16
#: Queries that are sent to all blocks at once.
QUERY_ROWS = 4096


def quantise(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, parts): floor(scale * component); vectors that are NULL, empty or hold NULL or non-finite parts are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    usable = vectors.where("vec_id is not null and size(embedding) > 0").where(finite)
    return usable.select(F.col("vec_id").cast("bigint").alias("vec_id"), parts.alias("parts"))


def build_index(quantised: DataFrame) -> DataFrame:
    """Blocks of the index: width (components per vector), vec_ids and parts (sorted by id), least, digits, slices.

    slices holds, for each component and then each binary digit of `parts - least`, a bitmap
    of the block's rows. Vectors of different widths go to different blocks.
    """
    names = ["width", "vec_ids", "parts", "least", "digits", "slices"]

    def block(ids: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(ids, kind="stable")
        ids, parts = ids[order], parts[order]
        least = int(parts.min())
        digits = max(1, int(parts.max() - least).bit_length())
        padded = np.zeros((-(-len(ids) // 64) * 64, parts.shape[1]), np.int64)
        padded[: len(ids)] = parts - least
        bits = (padded.T[:, None, :] >> np.arange(digits)[None, :, None]) & 1
        slices = np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")
        row = [parts.shape[1], ids.tobytes(), parts.astype("<i8").tobytes(), least, digits, slices.tobytes()]
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int32(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            ids, parts = batch.column("vec_id").to_numpy(), batch.column("parts")
            widths = parts.value_lengths().to_numpy()
            for width in np.unique(widths).tolist():
                at = np.flatnonzero(widths == width)
                own = parts.take(pa.array(at)).flatten().to_numpy().reshape(-1, width)
                held.setdefault(width, []).append((ids[at], own))
                if sum(len(x[0]) for x in held[width]) >= BLOCK_ROWS:
                    yield block(*map(np.concatenate, zip(*held.pop(width))))
        for rows in held.values():
            yield block(*map(np.concatenate, zip(*rows)))

    schema = "width int, vec_ids binary, parts binary, least bigint, digits int, slices binary"
    return written(quantised.mapInArrow(run, schema), "bit-slices")


def add_slices(by_weight: dict[int, np.ndarray]) -> list[np.ndarray]:
    """The digits of the rows' sums, lowest first, from stacks of bitmaps by the power of two they count."""
    digits, weight = [], min(by_weight)
    digits += [np.zeros_like(by_weight[weight][0])] * weight
    while by_weight:
        stack = by_weight.pop(weight, None)
        carries = [by_weight.pop(weight + 1)] if weight + 1 in by_weight else []
        while stack is not None and len(stack) > 1:
            third = len(stack) // 3
            if third:
                a, b, c = stack[:third], stack[third : 2 * third], stack[2 * third : 3 * third]
                either = a ^ b
                carries.append(a & b | either & c)
                stack = np.concatenate([either ^ c, stack[3 * third :]])
            else:
                carries.append(stack[:1] & stack[1:])
                stack = stack[:1] ^ stack[1:]
        digits.append(stack[0] if stack is not None else np.zeros_like(digits[0]))
        if carries:
            by_weight[weight + 1] = np.concatenate(carries)
        weight += 1
    return digits


def rows_of(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def best_rows(digits: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """The k rows with the highest sums; of rows that tie at the boundary, the first."""
    chosen, tied = np.zeros_like(allowed), allowed
    for digit in reversed(digits):
        high = tied & digit
        count = int(np.bitwise_count(chosen | high).sum())
        if count > k:
            tied = high
        else:
            chosen, tied = chosen | high, tied & ~digit
            if count == k:
                return rows_of(chosen)
    sure = rows_of(chosen)
    return np.concatenate([sure, rows_of(tied)[: k - len(sure)]])


def search_block(row: dict, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact scores of the block's k best rows for one query, whose own row takes no part."""
    ids, slices, digits = row["vec_ids"], row["slices"], row["digits"]
    # A negative weight times a part is its size times the part's complement, less a constant.
    flip = np.where(query < 0, ~np.uint64(0), np.uint64(0))[:, None, None]
    size = np.abs(query)
    stacks: dict[int, list[np.ndarray]] = {}
    for power in range(int(size.max()).bit_length()):
        weighted = np.flatnonzero(size >> power & 1)
        if len(weighted):
            bitmaps = slices[weighted] ^ flip[weighted]
            for digit in range(digits):
                stacks.setdefault(power + digit, []).append(bitmaps[:, digit])
    allowed = row["all"].copy()
    for at in range(*np.searchsorted(ids, [own_id, own_id + 1])):
        allowed[at // 64] &= ~(np.uint64(1) << np.uint64(at % 64))
    sums = add_slices({weight: np.concatenate(x) for weight, x in stacks.items()}) if stacks else []
    best = best_rows(sums, allowed, k)
    return ids[best], row["parts"][best] @ query


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each quantised query its k rows of highest inner product: query_id, rank, vec_id, score.

    Ties go to the smaller vec_id. A query is compared with vectors of its own width, and not
    with rows of its own id. Repeated query rows count once. The queries are taken in blocks of
    `QUERY_ROWS`, each sent to all blocks of the index.
    """
    queries = written(queries.dropDuplicates(["vec_id"]), "queries")
    blocks = -(-queries.count() // QUERY_ROWS) or 1
    best = []
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        best.append(written(_search_blocks(index, own, k), "found"))
    found = best[0]
    for more in best[1:]:
        found = found.union(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search_blocks(index: DataFrame, queries: list, k: int) -> DataFrame:
    """The k best rows of every index block for each query of a bounded list."""
    sent = index.sparkSession.sparkContext.broadcast([(x.vec_id, np.array(x.parts, np.int64)) for x in queries])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                row["vec_ids"] = ids = np.frombuffer(row["vec_ids"], "<i8")
                row["parts"] = np.frombuffer(row["parts"], "<i8").reshape(len(ids), row["width"])
                words = -(-len(ids) // 64)
                row["slices"] = np.frombuffer(row["slices"], "<u8").reshape(row["width"], row["digits"], words)
                row["all"] = np.packbits(np.arange(words * 64) < len(ids), bitorder="little").view("<u8")
                for query_id, parts in sent.value:
                    if len(parts) == row["width"]:
                        best, scores = search_block(row, parts, query_id, k)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(best), query_id)), pa.array(best), pa.array(scores)],
                            names=["query_id", "vec_id", "score"],
                        )

    return index.mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """Search all vectors for the nearest others of each row that `is_query` marks."""
    index = build_index(quantise(vectors, scale))
    return search(index, quantise(vectors.where(is_query), scale), k)

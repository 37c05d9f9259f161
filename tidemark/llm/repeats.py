"""What the removal of repeated passages from a corpus needs, whatever compares them.

A window is a run of words or bytes of fixed length. Its anchor is the short gram in it with
the least hash, so equal windows have equal anchors, while neighbouring windows mostly share
one. A sketch counts anchors and tells which windows may be repeated at all. Those are packed
into binary records and dealt to buckets, where equal windows meet.

The sketch is sent to every task, so its size has a limit. In a corpus that fills it, the anchors that
pass it are counted exactly as well, in one shuffle by anchor, and each text is given those that repeat.

An anchor that is very common is dealt by its document as well. Its buckets settle only that a
window has an earlier copy in the same bucket; windows without one meet again in a second deal.

A larger corpus has more buckets, and every record dealt to one has a cost of its own. So tasks collect what they find
and deal it in few, large records.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Cells of a sketch that are merged together.
CELLS = 1 << 16
#: Keys that a task counts at once; sorting them takes some 50 bytes each.
HELD_KEYS = 1_500_000
#: Cells of one block that are counted at once.
HELD_CELLS = 1 << 20
#: Removed runs, or anchors, that a task collects before it deals them.
HELD_RUNS = 200_000
#: An anchor estimated to occur this often is dealt by its document too.
COMMON = 200
#: Largest sketch: 2 rows of 2**29 cells, of which 64 MB bitmaps are sent to the tasks.
MAX_BITS = 29
#: Stands for a NULL doc_id, which counts as the smallest.
NO_ID = -(1 << 63)

BUCKET_SCHEMA = "bucket bigint, kind int, doc_id bigint, tie int, text string, records binary"


def least_in_windows(grams: np.ndarray, width: int) -> np.ndarray:
    """For each window of `width` grams the position of the one with the least hash, the first of equals."""
    best = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while size < width:
        step = min(size, width - size)
        best = np.minimum(best[: len(best) - step], best[step:])
        size += step
    return (best & np.uint64(0xFFFFFFFF)).astype(np.int64)


def text_size(documents: DataFrame) -> int:
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


class Sketch:
    """Bitmaps of the cells that count at least 2 (one per row of the sketch), and of those of common anchors."""

    def __init__(self, bits: int):
        self.bits = bits
        self.repeats = np.zeros((2, (1 << bits) // 8), np.uint8)
        self.commons = np.zeros((1 << bits) // 8, np.uint8)

    def cells(self, keys: np.ndarray, row: int) -> np.ndarray:
        return (keys >> np.uint64(32 * row)) & np.uint64((1 << self.bits) - 1)

    @staticmethod
    def _has(bitmap: np.ndarray, cells: np.ndarray) -> np.ndarray:
        return (bitmap[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def repeated(self, keys: np.ndarray) -> np.ndarray:
        """False only for keys that occur once; a count-min estimate is never too low."""
        return self._has(self.repeats[0], self.cells(keys, 0)) & self._has(self.repeats[1], self.cells(keys, 1))

    def common(self, keys: np.ndarray) -> np.ndarray:
        return self._has(self.commons, self.cells(keys, 0))


def wanted_bits(expected: int) -> int:
    """Cells, as a power of two, that leave three quarters of a sketch of `expected` keys empty."""
    return (4 * max(expected, 1)).bit_length()


def count_anchors(
    documents: DataFrame, anchors: Callable[[pa.RecordBatch], np.ndarray], slices: Callable, expected: int
) -> Broadcast:
    """A `Sketch` of the anchor keys of all documents; `expected` is about how many there are."""
    bits = max(16, min(MAX_BITS, wanted_bits(expected)))
    # Single anchors that share a cell must not make it look common.
    common = COMMON + (4 * expected >> bits)
    shape = Sketch(16)
    shape.bits = bits

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The counted cells of a partition by block, two bytes for each count."""
        held, size = [], 0

        def blocks() -> Iterator[pa.RecordBatch]:
            keys = np.concatenate(held)
            for row in (0, 1):
                cells = np.sort(shape.cells(keys, row))
                numbers, at = np.unique(cells // CELLS, return_index=True)
                parts = np.split((cells % CELLS).astype("<u2"), at[1:])
                columns = [pa.array(numbers.astype(np.int64) * 2 + row), pa.array([x.tobytes() for x in parts])]
                yield pa.RecordBatch.from_arrays(columns, ["block", "cells"])

        for batch in slices(batches):
            held.append(anchors(batch))
            size += len(held[-1])
            if size > HELD_KEYS:
                yield from blocks()
                held, size = [], 0
        if size:
            yield from blocks()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, size, counts = None, [], 0, np.zeros(CELLS, np.int64)

        def block() -> pa.RecordBatch:
            maps = [np.packbits(counts >= least, bitorder="little").tobytes() for least in (2, common)]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in ([at], *([x] for x in maps))], ["block", "repeats", "commons"])

        def add() -> None:
            counts[:] += np.bincount(np.frombuffer(b"".join(held), "<u2"), minlength=CELLS)
            held.clear()

        for batch in batches:
            for number, cells in zip(batch.column("block").to_pylist(), batch.column("cells").to_pylist()):
                if number != at or size > HELD_CELLS:
                    add()
                    size = 0
                if number != at:
                    if at is not None:
                        yield block()
                    at = number
                    counts[:] = 0
                held.append(cells)
                size += len(cells) // 2
        if at is not None:
            add()
            yield block()

    cells = documents.select("text").mapInArrow(partial, "block bigint, cells binary")
    merged = cells.repartition("block").sortWithinPartitions("block")
    # A local iterator runs one partition after the other, so all blocks are counted before it starts.
    counted = merged.mapInArrow(merge, "block bigint, repeats binary, commons binary").persist(StorageLevel.DISK_ONLY)
    counted.count()
    sketch = Sketch(bits)
    width = CELLS // 8
    for row in counted.toLocalIterator():
        at = slice(row.block // 2 * width, (row.block // 2 + 1) * width)
        sketch.repeats[row.block % 2, at] = np.frombuffer(row.repeats, np.uint8)
        if row.block % 2 == 0:
            sketch.commons[at] = np.frombuffer(row.commons, np.uint8)
    counted.unpersist()
    return documents.sparkSession.sparkContext.broadcast(sketch)


def prefiltered(
    documents: DataFrame, anchors: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], slices: Callable, expected: int
) -> tuple[DataFrame, Broadcast]:
    """The documents and a sketch of their anchors, from which `may_repeat` tells what can be repeated.

    `documents` are as `with_keys` returns them, and `anchors` returns keys and the number of the text of each.
    If the keys fill the largest sketch, the documents get a column `anchors` of those that were counted twice or more.
    """
    sketch = count_anchors(documents, lambda batch: anchors(batch)[0], slices, expected)
    if wanted_bits(expected) <= MAX_BITS:
        return documents, sketch

    buckets = expected // HELD_KEYS + 64

    def unsettled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The anchors to be counted, with their texts, by anchor."""

        held = Held(HELD_RUNS, lambda found: deal(found["anchor"] % np.uint64(buckets), 0, packer(OWNED, found)))
        for batch in slices(batches):
            keys, texts = anchors(batch)
            # Common anchors do not take part, which bounds the texts of each one here.
            asked = sketch.value.repeated(keys) & ~sketch.value.common(keys)
            yield from held.add({"anchor": keys[asked]} | owners_of(batch, texts[asked]))
        yield from held.rest()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The anchors that occur again, by text."""

        held = Held(HELD_RUNS, lambda found: deal(found["doc"] % buckets, 0, packer(OWNED, found)))
        for _, records in buckets_of(batches):
            found = unpack(OWNED, records)
            order = np.argsort(found["anchor"])
            same = np.diff(found["anchor"][order]) == 0
            again = order[np.append(False, same) | np.append(same, False)]
            yield from held.add({name: x[again] for name, x in found.items()})
        yield from held.rest()

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, records in buckets_of(batches):
            columns = unpack(OWNED, records)
            order = np.lexsort((columns["tie"], columns["doc"]))
            columns = {name: x[order] for name, x in columns.items()}
            new = (np.diff(columns["doc"]) != 0) | (np.diff(columns["tie"]) != 0)
            first = np.flatnonzero(np.append(True, new))
            keys = [x.tobytes() for x in np.split(columns["anchor"], first[1:])]
            owners = [pa.array(columns["doc"][first]), pa.array(columns["tie"][first])]
            yield pa.RecordBatch.from_arrays([*owners, pa.array(keys, pa.binary())], ["doc_id", "tie", "anchors"])

    repeated = documents
    for step in (unsettled, counted):
        repeated = exchanged(repeated.mapInArrow(step, BUCKET_SCHEMA), buckets)
    repeated = repeated.mapInArrow(of_texts, "doc_id bigint, tie int, anchors binary")
    return documents.join(repeated, ["doc_id", "tie"], "left"), sketch


def may_repeat(sketch: Sketch, keys: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Which anchor keys of a slice of `prefiltered` documents may occur again; False only for single ones."""
    again = sketch.repeated(keys)
    if "anchors" in batch.schema.names:
        counted = np.frombuffer(b"".join(x for x in batch.column("anchors").to_pylist() if x), "<u8")
        again &= sketch.common(keys) | np.isin(keys, counted)
    return again


def owners_of(batch: pa.RecordBatch, texts: np.ndarray) -> dict[str, np.ndarray]:
    """What tells apart the texts of a slice, for each of the texts asked for."""
    return {"doc": batch.column("doc_id").to_numpy()[texts], "tie": batch.column("tie").to_numpy()[texts]}


class Held:
    """Columns that a task collects until they have more than `limit` rows, and then hands to `deal`."""

    def __init__(self, limit: int, deal: Callable[[dict[str, np.ndarray]], Iterator[pa.RecordBatch]]):
        self.limit, self.deal = limit, deal
        self.columns: list[dict[str, np.ndarray]] = []
        self.size = 0

    def add(self, columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        self.columns.append(columns)
        self.size += len(next(iter(columns.values())))
        if self.size > self.limit:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.size:
            yield from self.deal({name: np.concatenate([x[name] for x in self.columns]) for name in self.columns[0]})
        self.columns, self.size = [], 0


def deal(bucket: np.ndarray, kind: int, pack: Callable[[np.ndarray, np.ndarray], list[bytes]]) -> Iterator[pa.RecordBatch]:
    """One row per bucket; `pack` gets the positions of all records by bucket and the number of each bucket's."""
    if len(bucket):
        order = np.argsort(bucket, kind="stable")
        numbers, counts = np.unique(bucket, return_counts=True)
        yield rows_of(numbers.astype(np.int64), kind, pack(order, counts))


def rows_of(buckets: np.ndarray, kind: int, records: list[bytes]) -> pa.RecordBatch:
    n = len(buckets)
    columns = [pa.array(buckets, pa.int64()), pa.array([kind] * n, pa.int32()), pa.nulls(n, pa.int64())]
    columns += [pa.nulls(n, pa.int32()), pa.nulls(n, pa.string()), pa.array(records, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "kind", "doc_id", "tie", "text", "records"])


def exchanged(rows: DataFrame, by_document: int) -> DataFrame:
    """Bring the rows of each bucket together.

    A task gets what some 64 MB of text give (`by_document` is their number of `document_buckets`), unless the session
    asks for more tasks.
    """
    tasks = by_document // 16
    if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        rows = rows.repartition(tasks, "bucket")
    else:
        rows = rows.repartition("bucket")
    return rows.sortWithinPartitions("bucket", "kind")


def buckets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[bytes]]]:
    """(bucket, its records) from rows sorted by bucket."""
    at, held = None, []
    for batch in batches:
        for bucket, records in zip(batch.column("bucket").to_pylist(), batch.column("records").to_pylist()):
            if bucket != at and held:
                yield at, held
                held = []
            at = bucket
            held.append(records)
    if held:
        yield at, held


#: An anchor and the text that it is in.
OWNED = [("anchor", "<u8"), ("doc", "<i8"), ("tie", "<i4")]
#: A removed run: its document, and its first unit and length in it.
REMOVED = [("doc", "<i8"), ("tie", "<i4"), ("start", "<i4"), ("length", "<i4")]


def places(kinds: list[tuple[str, str]], counts: np.ndarray) -> Iterator[tuple[str, np.dtype, np.ndarray]]:
    """For each column where the bytes of its values lie in records of `counts` rows that follow each other.

    Records are stored column by column, which compresses better than row by row.
    """
    width = sum(np.dtype(kind).itemsize for _, kind in kinds)
    before = np.cumsum(counts) - counts
    within = np.arange(counts.sum()) - np.repeat(before, counts)
    skip = 0
    for name, kind in kinds:
        size = np.dtype(kind).itemsize
        at = np.repeat(before * width + counts * skip, counts) + within * size
        yield name, np.dtype(kind), at[:, None] + np.arange(size)
        skip += size


def pack(kinds: list[tuple[str, str]], columns: dict[str, np.ndarray], order: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Records of `counts` rows each, which are taken in `order`."""
    width = sum(np.dtype(kind).itemsize for _, kind in kinds)
    data = np.empty(len(order) * width, np.uint8)
    for name, kind, at in places(kinds, counts):
        data[at] = columns[name][order].astype(kind).view(np.uint8).reshape(at.shape)
    data, ends = data.tobytes(), (np.cumsum(counts) * width).tolist()
    return [data[start:end] for start, end in zip([0, *ends], ends)]


def packer(kinds: list[tuple[str, str]], columns: dict[str, np.ndarray]) -> Callable[[np.ndarray, np.ndarray], list[bytes]]:
    return lambda order, counts: pack(kinds, columns, order, counts)


def unpack(kinds: list[tuple[str, str]], records: list[bytes]) -> dict[str, np.ndarray]:
    width = sum(np.dtype(kind).itemsize for _, kind in kinds)
    data = np.frombuffer(b"".join(records), np.uint8)
    counts = np.array([len(x) for x in records], np.int64) // width
    return {name: data[at].reshape(-1).view(kind) for name, kind, at in places(kinds, counts)}


def document_buckets(size: int) -> int:
    """Number of buckets for documents of `size` bytes together; odd, so that ids with a common factor spread."""
    return 2 * (size // (8 << 20)) + 65


def with_keys(documents: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """doc_id (NULL as `NO_ID`), tie, which tells apart different texts of one id, and text ('' for NULL).

    The columns `carried` follow as one, `rest`.
    """
    text = F.coalesce("text", F.lit(""))
    rest = [F.struct(*carried).alias("rest")] if carried else []
    return documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.hash(text).alias("tie"), text.alias("text"), *rest)


def removals(buckets: int) -> Held:
    """Collects removed runs and deals them to the buckets of their documents."""
    return Held(HELD_RUNS, lambda found: deal(found["doc"] % buckets, 0, packer(REMOVED, found)))


def each_document(
    documents: DataFrame,
    removed: DataFrame,
    buckets: int,
    result: Callable[[str, np.ndarray, np.ndarray], tuple],
    schema: list[tuple[str, str, pa.DataType]],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Bring each document together with its removed runs.

    Returns doc_id, what `result(text, starts, lengths)` returns, as `schema` names and types it,
    and the columns `carried` in one column `rest`.
    """
    own = with_keys(documents, carried)
    removed = removed.select("bucket", "kind", "doc_id", "tie", "text", "records")
    bucket, kind, records = F.pmod("doc_id", F.lit(buckets)), F.lit(1), F.lit(None).cast("binary")
    own = own.select(bucket.alias("bucket"), kind.alias("kind"), "doc_id", "tie", "text", records.alias("records"), *own.columns[3:])
    fields = ", ".join(["doc_id bigint", *(f"{name} {ddl}" for name, ddl, _ in schema)])
    if carried:
        removed = removed.withColumn("rest", F.lit(None).cast(own.schema["rest"].dataType))
        fields = StructType([*StructType.fromDDL(fields).fields, StructField("rest", own.schema["rest"].dataType)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, runs = None, [], None
        for batch in batches:
            out, rows = [], []
            for row, (bucket, kind, doc, tie, text, record) in enumerate(zip(*(x.to_pylist() for x in batch.columns[:6]))):
                if bucket != at:
                    at, held, runs = bucket, [], None
                if kind == 0:
                    held.append(record)
                    continue
                if runs is None:
                    runs = unpack(REMOVED, held)
                    order = np.lexsort((runs["start"], runs["tie"], runs["doc"]))
                    runs, held = {name: x[order] for name, x in runs.items()}, []
                low, high = np.searchsorted(runs["doc"], doc), np.searchsorted(runs["doc"], doc, "right")
                first, last = low + np.searchsorted(runs["tie"][low:high], tie), low + np.searchsorted(runs["tie"][low:high], tie, "right")
                out.append((None if doc == NO_ID else doc, *result(text, runs["start"][first:last], runs["length"][first:last])))
                rows.append(row)
            if out:
                columns = [pa.array(x, kind) for x, kind in zip(zip(*out), [pa.int64(), *(x[2] for x in schema)])]
                columns += [x.take(pa.array(rows)) for x in batch.columns[6:]]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *(x[0] for x in schema), *(["rest"] if carried else [])])

    return exchanged(own.union(removed), buckets).mapInArrow(run, fields)


def covered(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which of `size` units lie in any of the runs."""
    edges = np.bincount(starts, minlength=size + 1) - np.bincount(starts + lengths, minlength=size + 1)
    return np.cumsum(edges[:size]) > 0

"""Removal of byte strings that an earlier document has too, by sorted suffixes.

Only strings whose anchor is repeated somewhere can be repeated themselves. The text around
such anchors is dealt to shards, so that equal strings meet. Each shard sorts the suffixes of its
texts by induction; strings that agree in `STRING_BYTES` bytes then stand side by side, and the
smallest doc_id among them decides.

Around a very common anchor most strings reach into the own text of their document. Those that have no
earlier copy in their shard are counted in a second sketch, and the ones that may be repeated are dealt
once more, each by its own bytes. So a shard never holds all the text around one anchor.
"""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import repeats
from tidemark.llm.induced_sorting import sorted_suffixes
from tidemark.llm.storage import written
from tidemark.llm.text_arrays import byte_run_hashes, byte_span_hashes, mix, text_bytes, text_slices

STRING_BYTES = 50
#: Bytes of an anchor.
GRAM_BYTES = 20
#: Bytes of text that are hashed at once; each takes some 80 bytes of memory meanwhile.
SLICE_BYTES = 1 << 18
#: As the length of a removed run: the string that starts there goes wherever it starts in the document.
EVERYWHERE = 0

#: Bytes of packed passages that are unpacked at once.
PACKED_BYTES = 4 << 20
#: Bytes of passages that a task collects before it deals them, so that a bucket gets few large records.
HELD_BYTES = 4 << 20
#: Spans that are copied at once.
GATHERED = 8192

#: A passage: `strings` starts of strings that share an anchor, which is `anchor` bytes behind the first start.
#: Its bytes stand behind all records. With `copies`, its strings stand for all their copies in the document.
PASSAGES = [("doc", "<i8"), ("tie", "<i4"), ("start", "<i4"), ("strings", "u1"), ("anchor", "u1"), ("copies", "?")]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for `sizes[0]` numbers, then the same for the next."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return text_slices(batches, SLICE_BYTES)


def strings(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Bytes, text bounds, starts of all strings, their anchors, gram hashes."""
    data, bounds = text_bytes(batch.column("text"))
    if len(data) < STRING_BYTES:
        return data, bounds, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = byte_run_hashes(data, GRAM_BYTES)
    anchors = repeats.least_in_windows(grams, STRING_BYTES - GRAM_BYTES + 1)
    starts = ranges(bounds[:-1], np.maximum(np.diff(bounds) - STRING_BYTES + 1, 0))
    return data, bounds, starts, anchors[starts], grams


def anchor_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each anchor and the number of its text; one that several strings share counts once."""
    _, bounds, starts, anchors, grams = strings(batch)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    return grams[anchors[first]], np.searchsorted(bounds, starts[first], "right") - 1


def gathered(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of all spans one after the other; their positions are worked out for a part of them at a time."""
    parts = range(0, max(len(starts), 1), GATHERED)
    return np.concatenate([data[ranges(starts[i : i + GATHERED], sizes[i : i + GATHERED])] for i in parts])


def pack(found: dict[str, np.ndarray], data: np.ndarray, order: np.ndarray, counts: np.ndarray) -> list[bytes]:
    sizes = found["strings"][order].astype(np.int64) + STRING_BYTES - 1
    texts = gathered(data, found["from"][order], sizes).tobytes()
    ends = np.cumsum(sizes)[np.cumsum(counts) - 1].tolist()
    heads = repeats.pack(PASSAGES, found, order, counts)
    return [
        b"".join((count.to_bytes(8, "little"), head, texts[start:end]))
        for count, head, start, end in zip(counts.tolist(), heads, [0, *ends], ends)
    ]


def unpack(records: list[bytes]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    width = sum(np.dtype(kind).itemsize for _, kind in PASSAGES)
    cuts = [8 + width * int.from_bytes(x[:8], "little") for x in records]
    found = repeats.unpack(PASSAGES, [x[8:cut] for x, cut in zip(records, cuts)])
    data = np.frombuffer(b"".join(x[cut:] for x, cut in zip(records, cuts)), np.uint8)
    sizes = found["strings"].astype(np.int64) + STRING_BYTES - 1
    return found | {"from": np.cumsum(sizes) - sizes, "size": sizes}, data


def repeated_strings(found: dict[str, np.ndarray], data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string of each passage, in order: its passage, and whether a smaller doc_id has it too."""
    documents, rank = np.unique(found["doc"], return_inverse=True)
    rank = rank.astype(np.int32)
    anchors = found["from"] + found["anchor"]
    starts, ends = np.append(found["from"], anchors), np.append(found["from"] + found["size"], anchors + GRAM_BYTES)
    texts, anchors = np.split(byte_span_hashes(data, starts, ends), 2)
    # Equal passages are sorted once, for the smallest of their documents.
    order = np.lexsort((rank, texts))
    new = np.flatnonzero(np.diff(texts[order], prepend=~texts[order][:1]))
    one = order[new]
    same = np.empty(len(order), np.int64)
    same[order] = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(order))))
    counts = found["strings"].astype(np.int64)
    passage = np.repeat(np.arange(len(counts)), counts)
    smallest = rank[one][same][passage]
    # Equal strings have equal anchors, so a passage is sorted only if another one has its anchor too.
    _, group, sharing = np.unique(anchors[one], return_inverse=True, return_counts=True)
    shared = sharing[group] > 1
    if shared.any():
        one = one[shared]
        sizes = found["size"][one]
        begin = np.cumsum(sizes + 1) - sizes - 1
        text = np.zeros(int(sizes.sum()) + len(sizes), np.uint8)
        text[ranges(begin, sizes)] = data[ranges(found["from"][one], sizes)] + np.uint8(1)  # UTF-8 has no byte 255
        least = np.repeat(rank[one], sizes + 1)
        for positions, common in sorted_suffixes(text, STRING_BYTES):
            groups = np.flatnonzero(np.append(True, common[1:] < STRING_BYTES))
            if len(groups) < len(positions):
                lowest = np.minimum.reduceat(least[positions], groups)
                least[positions] = np.repeat(lowest, np.diff(np.append(groups, len(positions))))
        of_shared = np.flatnonzero(shared[same])
        at = begin[np.cumsum(shared)[same[of_shared]] - 1]
        smallest[shared[same][passage]] = least[ranges(at, counts[of_shared])]
    return passage, smallest < rank[passage]


def string_keys(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of strings, other ones than those by which equal passages are found."""
    return byte_span_hashes(data, starts, starts + STRING_BYTES, seed=2)


def single_strings(found: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Each string of each passage, in order, as a passage of its own."""
    counts = found["strings"].astype(np.int64)
    parts = {name: np.repeat(found[name], counts) for name in ("doc", "tie", "copies")}
    parts |= {name: ranges(found[name].astype(np.int64), counts) for name in ("start", "from")}
    parts["anchor"] = np.repeat(found["from"] + found["anchor"], counts) - parts["from"]
    return parts | {"strings": np.ones(len(parts["doc"]), np.uint8)}


def open_passages(found: dict[str, np.ndarray], data: np.ndarray, gone: np.ndarray) -> dict[str, np.ndarray]:
    """The strings that are not gone, one of the copies in each document, joined where they follow each other."""
    single = {name: x[~gone] for name, x in single_strings(found).items()}
    passage = np.repeat(np.arange(len(found["strings"])), found["strings"])[~gone]
    keys = string_keys(data, single["from"])
    order = np.lexsort((single["tie"], single["doc"], keys))
    new = np.append(True, np.any([np.diff(x[order]) != 0 for x in (keys, single["doc"], single["tie"])], axis=0))[: len(order)]
    first = np.flatnonzero(new)
    single["copies"][order[first]] = np.diff(np.append(first, len(order))) > 1
    kept = np.sort(order[first])
    single, passage = {name: x[kept] for name, x in single.items()}, passage[kept]
    apart = (np.diff(passage) != 0) | (np.diff(single["from"]) != 1) | (single["copies"][1:] != single["copies"][:-1])
    begins = np.flatnonzero(np.append(True, apart)[: len(kept)])
    return {name: x[begins] for name, x in single.items()} | {"strings": np.diff(np.append(begins, len(kept)))}


def open_keys(batch: pa.RecordBatch) -> np.ndarray:
    """The hash of each string of packed passages."""
    found, data = unpack(batch.column("text").to_pylist())
    return string_keys(data, single_strings(found)["from"])


def packed_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return text_slices(batches, PACKED_BYTES, fill=False)


def find_repeats(documents: DataFrame, by_document: int, size: int) -> DataFrame:
    """The removed runs of all documents, in the buckets of their documents."""
    keyed = repeats.with_keys(documents)
    keyed, sketch = repeats.prefiltered(keyed, anchor_keys, slices, size // 15)
    buckets = size // (2 << 20) + 64

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def portion() -> Iterator[pa.RecordBatch]:
            found = {name: np.concatenate([x[name] for x, _ in held]) for name in held[0][0]}
            sizes = found["strings"] + STRING_BYTES - 1
            found["from"] = np.cumsum(sizes) - sizes
            data = np.concatenate([x for _, x in held])
            yield from repeats.deal(found["bucket"], 2, lambda order, counts: pack(found, data, order, counts))

        for batch in slices(batches):
            data, bounds, starts, anchors, grams = strings(batch)
            first = np.flatnonzero(np.diff(anchors, prepend=-1))
            counts = np.diff(np.append(first, len(anchors)))
            keys = grams[anchors[first]]
            again = repeats.may_repeat(sketch.value, keys, batch)
            first, counts, keys = first[again], counts[again], keys[again]
            text = np.searchsorted(bounds, starts[first], "right") - 1
            found = repeats.owners_of(batch, text) | {
                "start": starts[first] - bounds[text],
                "strings": counts,
                "anchor": anchors[first] - starts[first],
                "copies": np.zeros(len(first), bool),
            }
            bucket = (keys >> np.uint64(32)) % np.uint64(buckets)
            spread = mix(keys + mix(found["doc"].view(np.uint64))) % np.uint64(buckets) + np.uint64(buckets)
            found["bucket"] = np.where(sketch.value.common(keys), spread, bucket)
            held.append((found, data[ranges(starts[first], counts + STRING_BYTES - 1)]))
            size += len(held[-1][1])
            if size > HELD_BYTES:
                yield from portion()
                held, size = [], 0
        if held:
            yield from portion()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        removed = repeats.removals(by_document)
        for bucket, records in repeats.buckets_of(batches):
            found, data = unpack(records)
            passage, gone = repeated_strings(found, data)
            new = np.diff(passage, prepend=-1) != 0
            begins = np.flatnonzero(gone & (new | ~np.append(False, gone[:-1])))
            ends = np.flatnonzero(gone & np.append(new[1:] | ~gone[1:], True))
            own = passage[begins]
            first = np.flatnonzero(new)[own]
            runs = {"doc": found["doc"][own], "tie": found["tie"][own], "start": found["start"][own] + begins - first}
            runs["length"] = np.where(found["copies"][own], EVERYWHERE, ends - begins + STRING_BYTES)
            yield from removed.add(runs)
            if bucket >= buckets and not gone.all():
                left = open_passages(found, data, gone)
                size = len(left["doc"])
                yield repeats.rows_of(np.array([bucket]), 2, pack(left, data, np.arange(size), np.array([size])))
        yield from removed.rest()

    dealt = repeats.exchanged(keyed.mapInArrow(passages, repeats.BUCKET_SCHEMA), by_document)
    judged = written(dealt.mapInArrow(judge, repeats.BUCKET_SCHEMA), "judged-strings")
    left = judged.where("kind = 2").select(F.col("records").alias("text"))
    left_sketch = repeats.count_anchors(left, open_keys, packed_slices, repeats.text_size(left) // 4)

    def left_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in packed_slices(batches):
            found, data = unpack(batch.column("text").to_pylist())
            found = single_strings(found)
            keys = string_keys(data, found["from"])
            again = np.flatnonzero(left_sketch.value.repeated(keys))
            bucket = keys[again] % np.uint64(buckets)
            yield from repeats.deal(bucket, 2, lambda order, counts: pack(found, data, again[order], counts))

    dealt = repeats.exchanged(left.mapInArrow(left_strings, repeats.BUCKET_SCHEMA), by_document)
    second = dealt.mapInArrow(judge, repeats.BUCKET_SCHEMA)
    return judged.where("kind = 0").union(second.where("kind = 0"))


def removed_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which bytes of a text lie in its removed runs."""
    everywhere = starts[lengths == EVERYWHERE]
    if len(everywhere):
        keys = string_keys(data, np.arange(len(data) - STRING_BYTES + 1))
        copies = np.flatnonzero(np.isin(keys, keys[everywhere]))
        starts, lengths = np.append(starts, copies), np.append(lengths, np.full(len(copies), STRING_BYTES))
    return repeats.covered(len(data), starts, lengths)


def removal_digests(documents: DataFrame) -> DataFrame:
    """Remove each byte that a string of `STRING_BYTES` bytes covers which also starts in a document of smaller id.

    Texts count as UTF-8 bytes, NULL as none. Strings do not cross documents and are judged on the input.
    Returns doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 (of the bytes left).
    A NULL doc_id counts as the smallest; rows that share an id do not affect each other.
    """

    def result(text: str, starts: np.ndarray, lengths: np.ndarray) -> tuple:
        data = text.encode()
        gone = removed_bytes(np.frombuffer(data, np.uint8), starts, lengths)
        spans = int(np.count_nonzero(gone & ~np.append(False, gone[:-1]))) if len(starts) else 0
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if len(starts) else data
        return len(data), len(data) - len(kept), spans, sha256(kept).hexdigest()

    size = repeats.text_size(documents)
    by_document = repeats.document_buckets(size)
    schema = [(name, "bigint", pa.int64()) for name in ("n_bytes", "n_removed", "n_spans")]
    schema.append(("kept_sha256", "string", pa.string()))
    removed = find_repeats(documents, by_document, size)
    return repeats.each_document(documents, removed, by_document, result, schema)


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents with the bytes removed that `removal_digests` counts, with all their columns.

    A character of which only a part is left goes too. A column `n_chars` is counted anew. Texts that were wholly
    repeated stay as empty ones, and so do NULL texts.
    """

    def result(text: str, starts: np.ndarray, lengths: np.ndarray) -> tuple:
        if not len(starts):
            return (text,)
        data = np.frombuffer(text.encode(), np.uint8)
        return (data[~removed_bytes(data, starts, lengths)].tobytes().decode(errors="ignore"),)

    size = repeats.text_size(documents)
    by_document = repeats.document_buckets(size)
    removed = find_repeats(documents, by_document, size)
    carried = [x for x in documents.columns if x not in ("doc_id", "text")]
    left = repeats.each_document(documents, removed, by_document, result, [("text", "string", pa.string())], carried)
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return left.select(*(own[x].alias(x) if x in own else F.col("rest")[x].alias(x) for x in documents.columns))

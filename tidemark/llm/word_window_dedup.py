"""Removal of repeated word sequences, prefiltered by a count-min sketch.

The first pass counts the anchors of all windows in a sketch, merged from the sketches of the
partitions. Such a count is never too low, so windows whose anchor is estimated to occur once are
single. A corpus that fills the sketch has the anchors that pass it counted exactly too. The second pass groups the others by their words, exactly up to a 96-bit hash.
"""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm import repeats
from tidemark.llm.storage import written
from tidemark.llm.text_arrays import byte_span_hashes, is_space, mix, span_hashes, text_bytes, text_slices, word_spans

WINDOW_WORDS = 20
#: Words of an anchor.
GRAM_WORDS = 8
#: Windows that are compared in one piece.
BUCKET_WINDOWS = 500_000

WINDOWS = [("a", "<u8"), ("b", "<u4"), ("doc", "<i8"), ("tie", "<i4"), ("start", "<i4")]


def windows(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Word hashes, text of each word, first word of each text, starts of all windows, their anchors, gram hashes."""
    data, bounds = text_bytes(batch.column("text"))
    starts, ends, first = word_spans(is_space(data), bounds)
    words = byte_span_hashes(data, starts, ends)
    of = np.repeat(np.arange(len(batch)), np.diff(first))
    if len(words) < WINDOW_WORDS:
        return words, of, first, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(len(words) - GRAM_WORDS + 1)
    grams = span_hashes(words, at, at + GRAM_WORDS)
    anchors = repeats.least_in_windows(grams, WINDOW_WORDS - GRAM_WORDS + 1)
    inside = np.flatnonzero(of[: len(anchors)] == of[WINDOW_WORDS - 1 :])
    return words, of, first, inside, anchors[inside], grams


def anchor_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each anchor and the number of its text; one that several windows share counts once."""
    _, of, _, _, anchors, grams = windows(batch)
    at = np.unique(anchors)
    return grams[at], of[at]


def remove_repeated_words(documents: DataFrame) -> DataFrame:
    """Remove each word that a window of `WINDOW_WORDS` words covers whose words also start earlier.

    Earlier means in a document with a smaller doc_id, or before it in the same document. Windows are
    judged on the input. Returns doc_id, n_words, n_removed, kept (the other words, joined by one
    space) and kept_sha256. A NULL doc_id counts as the smallest. Of rows that repeat an id, neither
    is earlier at the same place.
    """
    size = repeats.text_size(documents)
    keyed = repeats.with_keys(documents)
    keyed, sketch = repeats.prefiltered(keyed, anchor_keys, text_slices, size // 40)
    buckets = size // 6 // BUCKET_WINDOWS + 64
    by_document = repeats.document_buckets(size)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, of, first, at, anchors, grams = windows(batch)
            keys = grams[anchors]
            again = repeats.may_repeat(sketch.value, keys, batch)
            at, keys = at[again], keys[again]
            text = of[at]
            found = {
                "a": span_hashes(words, at, at + WINDOW_WORDS),
                "b": span_hashes(mix(words), at, at + WINDOW_WORDS) >> np.uint64(32),
                "start": at - first[text],
            } | repeats.owners_of(batch, text)
            bucket = found["a"] % np.uint64(buckets)
            spread = mix(found["a"] + mix(found["doc"].view(np.uint64))) % np.uint64(buckets) + np.uint64(buckets)
            bucket = np.where(sketch.value.common(keys), spread, bucket)
            yield from repeats.deal(bucket, 2, repeats.packer(WINDOWS, found))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        removed = repeats.removals(by_document)
        left = repeats.Held(BUCKET_WINDOWS, lambda x: repeats.deal(x["a"] % np.uint64(buckets), 2, repeats.packer(WINDOWS, x)))
        for bucket, records in repeats.buckets_of(batches):
            found = repeats.unpack(WINDOWS, records)
            order = np.lexsort((found["start"], found["doc"], found["b"], found["a"]))
            found = {name: x[order] for name, x in found.items()}
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(found["a"]) != 0) | (np.diff(found["b"]) != 0)
            first = np.flatnonzero(new)[np.cumsum(new) - 1]
            later = (found["doc"] != found["doc"][first]) | (found["start"] != found["start"][first])
            gone = {name: found[name][later] for name in ("doc", "tie", "start")}
            gone["length"] = np.full(len(gone["doc"]), WINDOW_WORDS)
            yield from removed.add(gone)
            if bucket >= buckets:
                yield from left.add({name: x[~later] for name, x in found.items()})
        yield from removed.rest()
        yield from left.rest()

    dealt = repeats.exchanged(keyed.mapInArrow(candidates, repeats.BUCKET_SCHEMA), by_document)
    judged = written(dealt.mapInArrow(judge, repeats.BUCKET_SCHEMA), "judged-windows")
    second = repeats.exchanged(judged.where("kind = 2"), by_document).mapInArrow(judge, repeats.BUCKET_SCHEMA)
    removed = judged.where("kind = 0").union(second)

    def result(text: str, starts: np.ndarray, lengths: np.ndarray) -> tuple:
        words = text.encode().split()  # at the same six bytes as `is_space`
        count = len(words)
        if len(starts):
            gone = repeats.covered(count, starts, lengths)
            words = [words[i] for i in np.flatnonzero(~gone)]
        kept = b" ".join(words)
        return count, count - len(words), kept.decode(), sha256(kept).hexdigest()

    schema = [("n_words", "bigint", pa.int64()), ("n_removed", "bigint", pa.int64())]
    schema += [("kept", "string", pa.string()), ("kept_sha256", "string", pa.string())]
    return repeats.each_document(documents, removed, by_document, result, schema)

"""Document fingerprints from the quartiles of hashed byte triplets.

Each position of a text's UTF-8 bytes gives a triplet of bytes a few positions apart. Triplets are hashed
into buckets and counted. The digest holds, for each bucket, the quartile of its count, and the
text's length on a log scale. Similar texts have similar counts, so digests are compared by
how far their quartiles differ.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import SLICE_BYTES, text_bytes

BUCKETS = 512
#: Distances from a triplet's first byte to the others.
GAPS = (3, 7)
#: Mean difference of quartile codes between unrelated texts.
UNRELATED = 1.25

_TABLES = np.random.default_rng(5).integers(0, BUCKETS, (3, 256), np.int32)


def digests(texts: list[str]) -> np.ndarray:
    """One row per text: its length code (0 to 255), then a quartile code (0 to 3) per bucket."""
    data, bounds = text_bytes(pa.array(texts, pa.large_string()))
    sizes = np.diff(bounds)
    of = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    buckets = _TABLES[0][data]
    for gap, table in zip(GAPS, _TABLES[1:]):
        later = np.zeros_like(data)  # behind a text's end stand zeros
        later[:-gap] = np.where(of[:-gap] == of[gap:], data[gap:], 0)
        buckets ^= table[later]
    counts = np.bincount(of * BUCKETS + buckets, minlength=len(texts) * BUCKETS).reshape(-1, BUCKETS)
    cuts = np.partition(counts, [BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4], axis=1)
    out = np.zeros((len(texts), BUCKETS + 1), np.uint8)
    out[:, 0] = np.minimum(255, np.round(16 * np.log2(1 + sizes / 16)))
    for quarter in (1, 2, 3):
        out[:, 1:] += counts > cuts[:, [quarter * BUCKETS // 4]]
    return out


def as_text(digest: np.ndarray) -> str:
    """Two hexadecimal digits of length, then one for each two buckets."""
    codes = digest[1::2] << 2 | digest[2::2]
    return f"{digest[0]:02x}" + (codes[::2] << 4 | codes[1::2]).astype(np.uint8).tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal digests, about 0 for those of unrelated texts; never outside 0 to 1."""
    apart = np.abs(a.astype(np.int16) - b)
    length = np.maximum(0, apart[..., 0] - 8) / 64
    return np.clip(1 - apart[..., 1:].mean(axis=-1) / UNRELATED - length, 0, 1)


def in_order(documents: DataFrame, parts: int) -> DataFrame:
    """Deal documents into `parts` ranges of doc_id, each followed by the first document of the next range.

    Returns part, ahead (true for such a follower), doc_id, text, sorted by these. After the
    last range comes the first document of all. A NULL doc_id comes first; documents of one id
    are in the order of a hash of their text.
    """
    cuts = documents.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 10_000)).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64))

    @F.pandas_udf("int")
    def part_of(doc_id: pd.Series) -> pd.Series:
        known = doc_id.notna()
        return pd.Series(np.where(known, np.searchsorted(cuts, doc_id.where(known, 0).astype("int64")), 0)).astype("int32")

    dealt = documents.select("doc_id", part_of("doc_id").alias("part"))
    firsts = dealt.groupBy("part").agg(F.min("doc_id").alias("id"), F.max(F.isnull("doc_id")).alias("null_first"))
    order = [(x.part, None if x.null_first else x.id) for x in firsts.collect()]  # a row per part
    order.sort()
    ahead: dict[int | None, list[int]] = {}
    for (part, _), (_, following) in zip(order, order[1:] + order[:1]):
        ahead.setdefault(following, []).append(part)

    @F.pandas_udf("array<int>")
    def before(doc_id: pd.Series) -> pd.Series:
        return pd.Series([ahead.get(None if pd.isna(x) else int(x), []) for x in doc_id])

    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), part_of("doc_id").alias("part"), before("doc_id").alias("before"))
    own = F.array(F.struct(F.col("part"), F.lit(False).alias("ahead")))
    others = F.transform("before", lambda p: F.struct(p.alias("part"), F.lit(True).alias("ahead")))
    return (
        rows.select(F.explode(F.concat(own, others)).alias("at"), "doc_id", "text")
        .select("at.part", "at.ahead", "doc_id", "text", F.xxhash64("text").alias("tie"))
        .repartition("part")
        .sortWithinPartitions("part", "ahead", "doc_id", "tie")
    )


SCHEMA = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def compare_with_edits(documents: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint each whole text, a copy with its last quarter replaced, and the next document.

    In the copy the last floor(n_chars / 4) characters give way to the first as many (or all) of
    the next document by doc_id; after the last comes the first. near_edited and near_next are the
    likeness (0 to 1) of the text to the copy and to the next document. A NULL text counts as
    empty. A single document is its own next one. `parts` is the number of ranges of doc_id that are compared apart.
    """
    if parts is None:
        parts = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        """Rows of one part; the last is only the follower of the one before."""
        texts = [x[3] for x in rows]
        edited = []
        for text, following in zip(texts, texts[1:]):
            cut = len(text) // 4
            edited.append(text[: len(text) - cut] + following[:cut])
        own, changed = digests(texts), digests(edited)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([x[2] for x in rows[:-1]], pa.int64()),
                pa.array([len(x) for x in texts[:-1]], pa.int64()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
                pa.array([as_text(x) for x in own[:-1]]),
                pa.array([as_text(x) for x in changed]),
                pa.array(likeness(own[:-1], changed)),
                pa.array(likeness(own[:-1], own[1:])),
            ],
            names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(x).to_pylist() for x in ("part", "ahead", "doc_id", "text"))):
                if held and held[-1][0] != row[0]:
                    held, size = [], 0
                if held and held[-1][1]:
                    continue  # further rows with the id of the follower
                held.append(row)
                size += len(row[3])
                if len(held) > 1 and (row[1] or size > SLICE_BYTES):
                    yield compared(held)
                    held, size = held[-1:], len(row[3])

    return in_order(documents, parts).drop("tie").mapInArrow(run, SCHEMA)

"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams.

A text's features are its distinct words, pairs of neighbours and pairs with one word
between (skip-grams), hashed into a fixed number of coordinates. Each coordinate has its own
learning rate, and an L1 penalty leaves most weights at exactly zero, so the model is a small
table that is sent to every task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType
from xxhash import xxh64_intdigest

from tidemark.llm.storage import free_name
from tidemark.llm.text_arrays import byte_span_hashes, mix, text_bytes, text_slices, word_spans

#: Number of hashed coordinates is 2 to this power; coordinate 0 is the bias.
COORDINATE_BITS = 20
#: At most this many labelled documents are used for training, chosen by a hash of their id.
TRAINING_ROWS = 15_000
PASSES = 6
RATE, SMOOTHING, L1 = 4.0, 1.0, 6.0
THRESHOLD = 0.7

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes between words: all ASCII characters but letters and digits.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, coordinate) of every word, neighbour pair and skip-gram, repeats included."""
    data, bounds = text_bytes(texts)
    data = _LOWER[data]
    starts, ends, first = word_spans(_BETWEEN[data], bounds)
    words = byte_span_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(first))
    found, of = [words], [text]
    for gap, factor in ((1, 3), (2, 5)):
        same = text[gap:] == text[:-gap]
        found.append(mix(words[:-gap] * np.uint64(factor) + words[gap:])[same])
        of.append(text[gap:][same])
    coordinates = (np.concatenate(found) >> np.uint64(64 - COORDINATE_BITS)).astype(np.int32)
    return np.concatenate(of), np.maximum(coordinates, 1)


def distinct(text: np.ndarray, coordinates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique(text.astype(np.int64) << COORDINATE_BITS | coordinates)
    return keys >> COORDINATE_BITS, keys & ((1 << COORDINATE_BITS) - 1)


def fit(examples: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Weights after `PASSES` over (distinct coordinates, label 0 or 1), one example at a time."""
    z, n = np.zeros(1 << COORDINATE_BITS), np.zeros(1 << COORDINATE_BITS)

    penalty = np.full(len(z), L1)
    penalty[0] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -shrunk * RATE / (SMOOTHING + np.sqrt(n[at]))

    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(examples)):
            at, label = examples[i]
            own = weights(at)
            error = 1 / (1 + np.exp(-np.clip(own.sum(), -30, 30))) - label
            root = np.sqrt(n[at])
            n[at] += error**2
            z[at] += error - (np.sqrt(n[at]) - root) / RATE * own
    return weights(slice(None))


def train(documents: DataFrame, labels: DataFrame, may_learn: Column) -> np.ndarray:
    """Weights learnt from labelled documents whose id passes `may_learn`.

    Only `TRAINING_ROWS` labels are taken, so the join broadcasts a table of bounded size.
    Rows with a NULL id or label teach nothing. Without any label all weights are 0.
    """
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .where(may_learn)
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(TRAINING_ROWS)
    )
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct coordinates of each text in place of the text, which may be long."""
        for batch in text_slices(batches):
            text, coordinates = distinct(*features(batch.column("text")))
            own = np.split(coordinates.astype("<i4"), np.searchsorted(text, np.arange(1, len(batch))))
            own = [x.tobytes() + bytes(4) for x in own]  # with the bias
            columns = [batch.column("doc_id"), batch.column("toxic"), pa.array(own, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "toxic", "coordinates"])

    def run(table: pa.Table) -> pa.Table:
        examples = [np.frombuffer(x.as_buffer(), "<i4") for x in table.column("coordinates")]
        labels = table.column("toxic").to_pylist()
        # Rows arrive in any order, and what is learnt depends on it.
        ties = [(doc_id, label, xxh64_intdigest(own)) for doc_id, label, own in zip(table.column("doc_id").to_pylist(), labels, examples)]
        found = fit([(examples[i], labels[i]) for i in sorted(range(len(ties)), key=ties.__getitem__)])
        at = np.flatnonzero(found)
        return pa.table({"coordinate": at, "weight": found[at]})

    # The method learns from one row after the other, so the bounded sample is one group.
    examples = rows.select("doc_id", "toxic", "text").mapInArrow(hashed, "doc_id bigint, toxic int, coordinates binary")
    learnt = examples.groupBy().applyInArrow(run, "coordinate bigint, weight double")
    weights = np.zeros(1 << COORDINATE_BITS, np.float32)
    for row in learnt.collect():  # at most one row per coordinate
        weights[row.coordinate] = row.weight
    return weights


def score(documents: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """Add the toxicity of every whole text, from 0 to 1, as the column `name`.

    A NULL or empty text has no feature but the bias.
    """
    at = np.flatnonzero(weights)
    model = documents.sparkSession.sparkContext.broadcast((at.astype(np.int32), weights[at]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(1 << COORDINATE_BITS, np.float32)
        own[model.value[0]] = model.value[1]
        for batch in text_slices(batches, fill=False):
            text, coordinates = features(batch.column("text"))
            heavy = own[coordinates] != 0
            text, coordinates = distinct(text[heavy], coordinates[heavy])
            sums = np.bincount(text, own[coordinates], len(batch)) + own[0]
            yield batch.append_column(name, pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30)))))

    return documents.mapInArrow(run, StructType([*documents.schema.fields, StructField(name, DoubleType())]))


def held_out(doc_id: Column) -> Column:
    """Whether an id belongs to the third that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labels outside the held-out third and score all documents.

    Returns doc_id, held_out, score, predicted (1 from `THRESHOLD` on).
    """
    weights = train(documents, labels, ~held_out(F.col("doc_id")))
    return score(documents.select("doc_id", "text"), weights).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below `THRESHOLD`, with their columns as they were."""
    name = free_name(documents, "score")
    weights = train(documents, labels, ~held_out(F.col("doc_id")))
    return score(documents, weights, name).where(F.col(name) < THRESHOLD).drop(name)

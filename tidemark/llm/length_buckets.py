"""Training sequences whose lengths are powers of two, each from one document.

A document of L tokens is cut by the binary digits of L: first pieces of the greatest length
allowed, then one piece for each remaining digit that is 1, longest first. Each piece is a sequence
of its own. Sequences of equal length form a bucket, from which whole batches are drawn, so
no sequence holds two documents and none needs padding.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext
from tokenizers import Tokenizer
from tokenizers.normalizers import Sequence
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit
from tokenizers.pre_tokenizers import Sequence as PartsByWhiteSpace

from tidemark.llm.storage import written
from tidemark.llm.text_arrays import text_slices

#: A task forgets its encoded parts when it holds this many of them.
CACHED_PARTS = 1_000_000
#: Characters of a text that are encoded at once.
STRETCH = 1 << 20
#: Bytes of token ids that are passed on at once.
BATCH_BYTES = 1 << 22


class PartEncoder:
    """Ids of texts for a vocabulary that drops white space and marks the last token of each part of a text.

    Most texts are cut into parts here, as the vocabulary's own split pattern cuts them. Parts recur, so each is
    encoded once. Those that a text brings anew are encoded in one call and told apart by their marked tokens.
    """

    # Characters that never compose with each other, and the split pattern for lower-case text of them.
    unusual = re.compile("[^\x00-\xff‐-‧€]")
    letters, digits = "a-zªµºß-öø-ÿ", "0-9²³¹¼-¾"
    parts = re.compile(rf"[{letters}]+|'(?:[stmd]|re|ve|ll)|[{digits}]|[^ \t-\r\x85\xa0{letters}{digits}]+")
    # A part ends behind such punctuation too: words without white space are cut there.
    clauses = re.compile("(?<=[。、，！？])(?=[ぁ-ゖァ-ヺ一-鿿])")

    def __init__(self, vocabulary: str):
        self.library = Tokenizer.from_str(vocabulary)
        # For parts, which are normalised and cut already.
        self.merges = Tokenizer.from_str(vocabulary)
        self.merges.normalizer = Sequence([])
        self.merges.pre_tokenizer = PartsByWhiteSpace([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.special = [token.content for token in self.library.get_added_tokens_decoder().values()]
        tokens = self.library.get_vocab()
        self.last = np.zeros(max(tokens.values()) + 1, bool)
        self.last[[number for token, number in tokens.items() if token.endswith("</w>")]] = True
        self.of_part: dict[str, bytes] = {}
        self.of_word: dict[str, bytes] = {}

    def is_unusual(self, text: str) -> bool:
        return self.unusual.search(text) is not None or any(token in text for token in self.special)

    def usual(self, text: str) -> bytes:
        parts = self.parts.findall(text.lower())
        if new := list(set(parts).difference(self.of_part)):
            ids = np.array(self.merges.encode(" ".join(new), add_special_tokens=False).ids, "<u4")
            data, ends = ids.tobytes(), (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist()
            self.of_part.update((part, data[at:end]) for part, at, end in zip(new, [0, *ends], ends, strict=False))
        return b"".join(map(self.of_part.__getitem__, parts))

    def word(self, word: str) -> bytes:
        found = self.of_word.get(word)
        if found is None:
            ids = [self.library.encode(clause, add_special_tokens=False).ids for clause in self.clauses.split(word)]
            found = self.of_word[word] = b"".join(np.array(x, "<u4").tobytes() for x in ids)
        return found

    def encode(self, text: str) -> bytes:
        """The ids of the text as little-endian unsigned 32-bit integers."""
        found, at = [], 0
        while at < len(text):
            if len(self.of_part) + len(self.of_word) > CACHED_PARTS:
                self.of_part.clear()
                self.of_word.clear()
            end = text.find(" ", at + STRETCH)
            end = len(text) if end < 0 else end
            stretch = text[at:end]
            if self.is_unusual(stretch):
                # White space always ends a part, so the words with unusual characters are encoded apart.
                for unusual, words in groupby(stretch.replace("\n", " ").split(" "), self.is_unusual):
                    found += map(self.word, words) if unusual else [self.usual(" ".join(words))]
            else:
                found.append(self.usual(stretch))
            at = end
        return b"".join(found)


@lru_cache(maxsize=1)
def part_encoder(vocabulary: str) -> PartEncoder:
    """The encoder of this Python worker, which keeps its parts from task to task."""
    return PartEncoder(vocabulary)


def binary_pieces(tokens: int, longest: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces of a document, longest first; `longest` is a power of two."""
    start = 0
    while start < tokens:
        length = min(longest, 1 << ((tokens - start).bit_length() - 1))
        yield start, length
        start += length


SCHEMA = "doc_id bigint, start bigint, length int, doc_tokens bigint, ids binary, task int, place bigint"


def length_buckets(documents: DataFrame, vocabulary_path: str, end_id: int = 1, longest: int = 2048) -> DataFrame:
    """Tokenize all documents and cut them into sequences of 1, 2, 4, ... `longest` ids.

    Returns per sequence: doc_id, start (the document's ids before it), length, doc_tokens (ids of
    the document, its `end_id` included), ids (little-endian unsigned 32-bit integers) and sequence_id.
    Sequence ids run from 0 without gaps, bucket by bucket in the order of length, so a batch of
    equal lengths is a range of ids. `vocabulary_path` is a file of the tokenizers library whose
    vocabulary drops white space and splits words as `PartEncoder.parts` says.

    A NULL or empty text is a document of the end id alone. Repeated rows, repeated ids and NULL ids are
    documents each. An empty table gives no sequences. Other columns of `documents` are not read.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    end = end_id.to_bytes(4, "little")
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    names = ["doc_id", "start", "length", "doc_tokens", "ids", "task", "place"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = part_encoder(vocabulary)
        task = TaskContext.get().partitionId()
        placed: Counter[int] = Counter()
        rows: list[tuple] = []
        held = 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)

        for batch in text_slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = own.encode(text.as_py()) + end
                tokens = len(ids) // 4
                for start, length in binary_pieces(tokens, longest):
                    piece = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, start, length, tokens, piece, task, placed[length]))
                    placed[length] += 1
                    held += len(piece) + 64
                    if held >= BATCH_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
        if rows:
            yield batch_of(rows)

    # The table fixes each sequence's task and place, from which its number follows without a sort.
    sequences = written(documents.select("doc_id", "text").mapInArrow(run, SCHEMA), "length-buckets")
    counts = sequences.groupBy("length", "task").agg(F.count("*").alias("own"))  # a few rows per task
    earlier = Window.orderBy("length", "task").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "task", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("first"))
    # At most a row for each task and length, so it is sent to the sequences, not they to it.
    return sequences.join(F.broadcast(first), ["length", "task"]).select(
        "doc_id", "start", "length", "doc_tokens", "ids", (F.col("first") + F.col("place")).alias("sequence_id")
    )


def piece_digests(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Where each piece of each document went, with a checksum of its ids; each piece fills its sequence."""
    return length_buckets(documents, vocabulary_path).select(
        "doc_id", "start", F.col("length").cast("bigint").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", F.lit(0).cast("bigint").alias("offset"),
    )

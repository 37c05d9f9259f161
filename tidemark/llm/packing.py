"""Packing of tokenized documents into sequences of fixed length.

Documents are packed best-fit-decreasing: the longest piece first, each into the open
sequence with the least room that still holds it. A segment tree over room sizes finds that
sequence in log(length) steps. Each task packs blocks of documents as they come, so nothing
is shuffled and memory is bounded by the block.
"""

import re
from array import array
from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tidemark.llm.text_arrays import text_slices

#: How texts are split before the byte pairs of each part merge.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Tokens that are packed together; the few sequences with room left are the last of each block.
BLOCK_TOKENS = 2_000_000


#: A task forgets its encoded words when it holds this many of them.
CACHED_WORDS = 1_000_000


#: From this length on a word may hold a run of line feeds that is too long for the library's split.
LONG_WORD = 50_000


class WordEncoder(dict):
    """Byte-level BPE ids of texts, from a file of ranks; maps each word met, with its space, to its ids.

    The split pattern always cuts in front of a single space between words, so the words can be encoded
    apart. Texts with longer runs of white space around a space are encoded whole.
    """

    runs = re.compile(r" (?:\s|$)")
    # Runs of white space that are too long for the library's split.
    long_runs = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")

    def __init__(self, ranks: bytes):
        super().__init__()
        merges = {b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
        self.library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
        self.unsplit = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=merges, special_tokens={})
        self.end = max(merges.values()) + 1

    def __missing__(self, word: str) -> bytes:
        ids = self.library.encode_ordinary(" " + word) if len(word) < LONG_WORD else np.concatenate([*self.whole(" " + word)]).tolist()
        self[word] = found = array("i", ids).tobytes()
        return found

    def whole(self, text: str) -> Iterator[np.ndarray]:
        """The ids of a text with any white space. The split pattern leaves the last character of a run to the next word."""
        at = 0
        for run in self.long_runs.finditer(text):
            end = run.end() - (run.end() < len(text))
            yield self.library.encode_to_numpy(text[at : run.start()])
            yield self.unsplit.encode_to_numpy(text[run.start() : end])
            at = end
        yield self.library.encode_to_numpy(text[at:])

    def encode(self, text: str) -> np.ndarray:
        """The ids of the text and the end id."""
        if self.runs.search(text):
            return np.concatenate([*self.whole(text), [self.end]]).astype("<i4")
        if len(self) > CACHED_WORDS:
            self.clear()
        first, *words = text.split(" ")
        parts = [*(x.astype("<i4").tobytes() for x in self.whole(first)), *map(self.__getitem__, words)]
        return np.frombuffer(b"".join([*parts, self.end.to_bytes(4, "little")]), "<i4")


@lru_cache(maxsize=1)
def word_encoder(ranks: bytes) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return WordEncoder(ranks)


class RoomTree:
    """Segment tree over room sizes 0 to `length`; a node tells whether a sequence with such room is open."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.open = bytearray(2 * self.leaves)
        self.sequences: dict[int, list[int]] = defaultdict(list)

    def add(self, room: int, sequence: int) -> None:
        self.sequences[room].append(sequence)
        node = room + self.leaves
        while node and not self.open[node]:
            self.open[node] = 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) of the least room of at least `size`; None if there is none."""
        node = size + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.sequences[room].pop()
        if not self.sequences[room]:
            self.open[node] = 0
            while node > 1 and not self.open[node ^ 1]:
                node >>= 1
                self.open[node] = 0
        return room, sequence


def best_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Indexes of `sizes` (1 to `length` each) by sequence."""
    tree, packed = RoomTree(length), []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = tree.take(sizes[i])
        if found is None:
            found = length, len(packed)
            packed.append([])
        room, sequence = found
        packed[sequence].append(i)
        if room > sizes[i]:
            tree.add(room - sizes[i], sequence)
    return packed


def _lists(rows: tuple[np.ndarray, ...]) -> pa.ListArray:
    """A list of 32-bit integers for each row."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows).astype(np.int32)))


SCHEMA = (
    "input_ids array<int>, cu_seqlens array<int>, position_ids array<int>, doc_ids array<bigint>, "
    "piece_starts array<bigint>"
)


def pack_documents(documents: DataFrame, ranks_path: str, length: int = 4096) -> DataFrame:
    """Tokenize all documents and pack them into rows of exactly `length` ids.

    Returns per sequence: input_ids (padded at the end), cu_seqlens (where each piece starts, then
    where the last one ends), position_ids (restart at 0 with each piece and in the padding),
    doc_ids and piece_starts (document of each piece, and the piece's first token in it).
    A document ends with the end id; one longer than `length` is split, and its pieces together are the
    whole document. A NULL or empty text is a document of the end id alone. Repeated rows are
    packed each. `ranks_path` is a rank file in tiktoken's format; the end id is the one after its last.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()

    def rows(pieces: list[tuple[int | None, int, np.ndarray]], pad: int) -> Iterator[pa.RecordBatch]:
        packed = best_fit_decreasing([len(x[2]) for x in pieces], length)
        for at in range(0, len(packed), 256):
            out = []
            for members in packed[at : at + 256]:
                own = [pieces[i] for i in members]
                ends = np.cumsum([0, *(len(x[2]) for x in own)])
                ids = np.full(length, pad, np.int32)
                ids[: ends[-1]] = np.concatenate([x[2] for x in own])
                starts = np.zeros(length, np.int64)
                starts[ends[ends < length]] = ends[ends < length]
                positions = np.arange(length) - np.maximum.accumulate(starts)
                out.append((ids, ends, positions, [x[0] for x in own], [x[1] for x in own]))
            ids, ends, positions, doc_ids, starts = zip(*out)
            columns = [*(_lists(x) for x in (ids, ends, positions)), *(pa.array(x, pa.list_(pa.int64())) for x in (doc_ids, starts))]
            yield pa.RecordBatch.from_arrays(
                columns,
                names=["input_ids", "cu_seqlens", "position_ids", "doc_ids", "piece_starts"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = word_encoder(ranks)
        pieces: list[tuple[int | None, int, np.ndarray]] = []
        held = 0
        for batch in text_slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = own.encode(text)
                pieces += ((doc_id, at, ids[at : at + length]) for at in range(0, len(ids), length))
                held += len(ids)
            if held >= BLOCK_TOKENS:
                yield from rows(pieces, own.end)
                pieces, held = [], 0
        if pieces:
            yield from rows(pieces, own.end)

    return documents.select("doc_id", "text").mapInArrow(run, SCHEMA)

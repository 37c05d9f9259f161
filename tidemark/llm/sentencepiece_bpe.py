"""Encoding and decoding with merge-type (BPE) SentencePiece vocabularies.

Texts are encoded by an agenda of adjacent symbol pairs: the pair whose piece has the best
score merges first, the leftmost of equal scores before others, until no pair is a piece.
White space becomes the mark U+2581. As no piece of such a vocabulary has a mark behind another character, no
merge crosses from a word into the marks that follow it. A text is therefore cut in front of
each run of marks, and each distinct part is merged once per task and then looked up.

The sentencepiece library encodes every whole text too. Where it finds other ids, those are returned.
"""

import hashlib
import heapq
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tidemark.llm.text_arrays import text_slices

NO_PIECE = float("-inf")
MARK = "▁"
#: A task forgets its merged parts when it holds this many of them.
CACHED_PARTS = 1_000_000
#: Longer parts keep their agenda in a heap, shorter ones in a list.
SHORT_PART = 32


class Encoder(dict):
    """Encodes texts with one model; maps each part met, without its first mark, to its ids."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.scores = {
            library.id_to_piece(i): library.get_score(i)
            for i in ids
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))
        }
        self.ids = {piece: library.piece_to_id(piece) for piece in self.scores}
        self.bytes = {int(library.id_to_piece(i)[3:5], 16): i for i in ids if library.is_byte(i)}
        if len(self.bytes) != 256 or any(library.is_unused(i) for i in ids):
            raise ValueError("the vocabulary must have byte pieces and no unused pieces")
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in self.scores):
            raise ValueError("the vocabulary has pieces that run from one word into the next")
        if library.decode(library.encode(" ﬁ  b ")) != " ﬁ  b ":
            raise ValueError("the model normalizes texts; only models that keep texts as they are can be used")
        self.parts = re.compile(f"{MARK}({MARK}*[^{MARK}]*)")

    def __missing__(self, rest: str) -> bytes:
        part = MARK + rest
        symbols = self.merge_short(part) if len(part) <= SHORT_PART else self.merge_long(part)
        ids: list[int] = []
        for symbol in symbols:
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            else:
                ids += (self.bytes[x] for x in symbol.encode())
        self[rest] = found = array("I", ids).tobytes()
        return found

    def merge_short(self, part: str) -> list[str]:
        """Merge the best adjacent pair of the agenda, a list beside the symbols, until none is left."""
        score, symbols = self.scores.get, list(part)
        agenda = [score(a + b, NO_PIECE) for a, b in zip(part, part[1:])]
        while agenda and (best := max(agenda)) > NO_PIECE:
            at = agenda.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            del agenda[at]
            if at:
                agenda[at - 1] = score(symbols[at - 1] + symbols[at], NO_PIECE)
            if at < len(agenda):
                agenda[at] = score(symbols[at] + symbols[at + 1], NO_PIECE)
        return symbols

    def merge_long(self, part: str) -> list[str]:
        """The same with the agenda in a heap and the symbols in a linked list: n log n steps."""
        scores, symbols = self.scores, list(part)
        left, right = list(range(-1, len(part) - 1)), list(range(1, len(part) + 1))
        agenda: list[tuple[float, int, int, str]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < len(symbols) and (joined := symbols[a] + symbols[b]) in scores:
                heapq.heappush(agenda, (-scores[joined], a, b, joined))

        for a in range(len(part) - 1):
            offer(a, a + 1)
        while agenda:
            _, a, b, joined = heapq.heappop(agenda)
            if not symbols[a] or right[a] != b or symbols[a] + symbols[b] != joined:
                continue  # one of the two has merged with another symbol since
            symbols[a], symbols[b] = joined, ""
            right[a] = right[b]
            if right[a] < len(symbols):
                left[right[a]] = a
            offer(left[a], a)
            offer(a, right[a])
        return list(filter(None, symbols))

    def encode(self, texts: list[str]) -> list[bytes]:
        """For each text its ids as little-endian unsigned 32-bit integers, without begin and end."""
        found = []
        for text in texts:
            if not text:
                parts = []
            elif text[0] != " " and "  " not in text and MARK not in text:
                parts = text.split(" ")
            else:
                parts = self.parts.findall(MARK + text.replace(" ", MARK))
            found.append(b"".join(map(self.__getitem__, parts)))
        if len(self) > CACHED_PARTS:
            self.clear()
        return found

    def encode_checked(self, texts: list[str]) -> tuple[list[bytes], list[bool]]:
        """The ids of each whole text, and whether the library finds the same; where it does not, its ids count."""
        found, right = self.encode(texts), []
        for i, ids in enumerate(self.library.encode(texts, num_threads=1)):
            expected = array("I", ids).tobytes()
            right.append(found[i] == expected)
            if not right[i]:
                found[i] = expected
        return found, right


@lru_cache(maxsize=1)
def encoder(model: bytes) -> Encoder:
    """The encoder of this Python worker, which keeps its merged parts from task to task."""
    return Encoder(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_and_decode(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode each whole text with begin and end ids, and decode the ids again.

    Returns doc_id, n_tokens, ids (array<int>), decoded, matches_library (the sentencepiece library finds the
    same ids for the whole text; it does for every valid text and model, so false
    tells of a fault, and the library's ids stand in for the wrong ones). A NULL or empty
    text has only the begin and end ids. Repeated rows are encoded each; other columns are ignored.
    The model is read once on the driver (under a megabyte) and sent to the tasks.
    """
    model = read_model(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, texts, right in _coded(batches, model):
            lists = [np.frombuffer(x, "<u4").astype(np.int32) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [
                    doc_ids,
                    pa.array([len(x) for x in lists], pa.int64()),
                    pa.array(lists, pa.list_(pa.int32())),
                    pa.array(texts, pa.string()),
                    pa.array(right, pa.bool_()),
                ],
                names=["doc_id", "n_tokens", "ids", "decoded", "matches_library"],
            )

    schema = "doc_id bigint, n_tokens bigint, ids array<int>, decoded string, matches_library boolean"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def token_digests(documents: DataFrame, model_path: str) -> DataFrame:
    """As `encode_and_decode`, with SHA-256 digests in place of the ids and the decoded text.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit
    integers), decoded_sha256 (of the text in UTF-8), matches_library.
    """
    model = read_model(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, texts, right in _coded(batches, model):
            yield pa.RecordBatch.from_arrays(
                [
                    doc_ids,
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                    pa.array([hashlib.sha256(x.encode()).hexdigest() for x in texts]),
                    pa.array(right, pa.bool_()),
                ],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "matches_library"],
            )

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string, matches_library boolean"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _coded(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[tuple[pa.Array, list[bytes], list[str], list[bool]]]:
    """For each slice of rows: doc ids, ids with begin and end, decoded texts, agreement with the library."""
    own = encoder(model)
    begin, end = (np.array([x], "<u4").tobytes() for x in (own.library.bos_id(), own.library.eos_id()))
    for batch in text_slices(batches):
        found, right = own.encode_checked(batch.column("text").to_pylist())
        ids = [begin + x + end for x in found]
        texts = [own.library.decode(np.frombuffer(x, "<u4").tolist()) for x in ids]
        yield batch.column("doc_id"), ids, texts, right

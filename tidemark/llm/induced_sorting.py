"""Suffix sorting by induction, with queues that go to disk.

A suffix that is smaller than its successor is of the lower kind, otherwise of the upper kind.
Once the lower suffixes that follow an upper one are in order, one scan in ascending order
puts all upper suffixes in their places, and one in descending order all lower ones: each suffix met
sends the one before it to the end of the queue of its first byte. The queues carry positions and the
length of the common prefix with the suffix sent before, and are arrays that numpy handles in
one piece per queue.

Suffixes are sorted by their first `depth` bytes; those that agree so far are in any order.
"""

from collections.abc import Iterator
from tempfile import TemporaryFile

import numpy as np

#: Bytes that the queues of one sort hold in memory before they go to disk.
QUEUE_BYTES = 64 << 20


class BucketQueue:
    """A priority queue of (position, common prefix) by first byte, then by arrival.

    Beyond `memory` bytes its entries move to a file without a name, which vanishes with the queue.
    """

    def __init__(self, memory: int):
        self.memory, self.held, self.file = memory, 0, None
        self.entries: list[list] = [[] for _ in range(256)]

    def push(self, byte: int, positions: np.ndarray, common: np.ndarray) -> None:
        self.entries[byte].append((positions, common))
        self.held += positions.nbytes + common.nbytes
        if self.held > self.memory:
            self.file = self.file or TemporaryFile()
            for entries in self.entries:
                for i, entry in enumerate(entries):
                    if isinstance(entry[0], np.ndarray):
                        entries[i] = self.file.seek(0, 2), len(entry[0]), entry[0].dtype
                        self.file.write(entry[0].tobytes() + entry[1].tobytes())
            self.held = 0

    def pop(self, byte: int) -> tuple[np.ndarray, np.ndarray] | None:
        """All entries of a byte so far, in order; None if there are none."""
        found = []
        for entry in self.entries[byte]:
            if isinstance(entry[0], np.ndarray):
                self.held -= entry[0].nbytes + entry[1].nbytes
                found.append(entry)
            else:
                at, size, kind = entry
                self.file.seek(at)
                positions = np.frombuffer(self.file.read(size * kind.itemsize), kind)
                found.append((positions, np.frombuffer(self.file.read(size), np.uint8)))
        self.entries[byte] = []
        return tuple(map(np.concatenate, zip(*found))) if found else None


class Scan:
    """One scan over the sorted suffixes, which sends the suffixes before them to their queues."""

    def __init__(self, text: np.ndarray, depth: int, memory: int):
        self.text, self.depth, self.queue = text, depth, BucketQueue(memory)
        #: For each queue the shortest common prefix of neighbours scanned since it last grew.
        self.least = np.full(256, depth, np.uint8)

    def send(self, positions: np.ndarray, common: np.ndarray, chosen: np.ndarray) -> None:
        """Go over suffixes, each with its common prefix with the one scanned before; send on behalf of the chosen."""
        behind = np.minimum.accumulate(np.append(common, np.uint8(self.depth))[::-1])[::-1]
        at = np.flatnonzero(chosen)
        before = positions[at] - 1
        byte = self.text[before]
        order = np.argsort(byte, kind="stable")
        at, before, byte = at[order], before[order], byte[order]
        first = np.flatnonzero(np.diff(byte, prepend=np.int16(-1)))
        since = np.concatenate([[0], at[:-1] + 1]) if len(at) else at
        since[first] = 0
        spans = np.column_stack([since, at + 1]).ravel()
        shared = np.minimum.reduceat(np.append(common, np.uint8(self.depth)), spans)[::2] if len(at) else common[:0]
        shared[first] = np.minimum(shared[first], self.least[byte[first]])
        shared = np.minimum(shared + 1, self.depth).astype(np.uint8)
        ends = np.append(first[1:], len(at))
        self.least = np.minimum(self.least, behind[0])
        for start, end in zip(first.tolist(), ends.tolist()) if len(at) else ():
            self.queue.push(int(byte[start]), before[start:end], shared[start:end])
            self.least[byte[start]] = behind[at[end - 1] + 1]


def sort_by_bytes(text: np.ndarray, positions: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of the `depth` bytes behind them, and common prefixes with the one before.

    Eight bytes are compared at once; only those that tie go on to the next eight. `text`
    has `depth` + 8 more bytes than the positions reach.
    """
    eights = np.lib.stride_tricks.sliding_window_view(text, 8)
    positions = positions.copy()
    common = np.zeros(len(positions), np.uint8)
    group = np.zeros(len(positions), np.int64)
    open_ = np.arange(len(positions))
    for skip in range(0, depth, 8):
        keys = np.ascontiguousarray(eights[positions[open_] + skip]).view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((keys, group[open_])) if skip else np.argsort(keys, kind="stable")
        keys, own = keys[order], group[open_]
        positions[open_] = positions[open_][order]
        apart = keys[1:] ^ keys[:-1]
        same = (own[1:] == own[:-1]) & (apart == 0)
        equal = (apart.astype(">u8").view(np.uint8).reshape(-1, 8) != 0).argmax(axis=1)
        split = np.flatnonzero((own[1:] == own[:-1]) & (apart != 0))
        common[open_[split + 1]] = np.minimum(skip + equal[split], depth)
        tied = np.zeros(len(open_), bool)
        tied[1:] |= same
        tied[:-1] |= same
        group[open_] = np.cumsum(np.append(True, ~same)) if len(open_) else own
        common[open_[1:][same]] = min(skip + 8, depth)
        open_ = open_[tied]
        if not len(open_):
            break
    return positions, common


def sorted_suffixes(text: np.ndarray, depth: int, memory: int = QUEUE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All suffixes of `text` (bytes, the last one 0) sorted by their first `depth` bytes.

    Yields for each first byte, from the highest to the lowest, the positions in ascending order and
    each one's common prefix, up to `depth`, with the position before it.
    """
    size = len(text)
    text = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    own = text[:size]
    ends = np.append(np.flatnonzero(own[1:] != own[:-1]), size - 1)
    lower = np.repeat(np.append(own[ends[:-1] + 1] > own[ends[:-1]], True), np.diff(ends, prepend=-1))
    turns = np.flatnonzero(lower[1:] & ~lower[:-1]).astype(np.int32) + np.int32(1)
    turns, turns_common = sort_by_bytes(text, turns, depth)
    bounds = np.searchsorted(own[turns], np.arange(257))

    def between(a: int, b: int) -> int:
        differ = np.flatnonzero(text[a : a + depth] != text[b : b + depth])
        return int(differ[0]) if len(differ) else depth

    up, upper = Scan(own, depth, memory), BucketQueue(memory)
    for byte in range(256):
        last = None
        while found := up.queue.pop(byte):
            positions, common = found[0], found[1].copy()
            if last is None:
                common[0] = 0
            last = positions[-1]
            upper.push(byte, positions, common)
            up.send(positions, common, (positions > 0) & (own[positions - 1] >= byte))
        positions, common = turns[bounds[byte] : bounds[byte + 1]], turns_common[bounds[byte] : bounds[byte + 1]].copy()
        if len(positions):
            common[0] = 0 if last is None else between(last, positions[0])
            up.send(positions, common, positions > 0)

    down = Scan(own, depth, memory)
    for byte in range(255, -1, -1):
        parts, last = [], None
        while found := down.queue.pop(byte):
            positions, common = found[0], found[1].copy()
            if last is None:
                common[0] = 0
            last = positions[-1]
            parts.append((positions, common))
            down.send(positions, common, (positions > 0) & (own[positions - 1] <= byte))
        found = upper.pop(byte)
        joint = between(found[0][-1], last) if found and last is not None else 0
        if found:
            positions, common = found[0][::-1], np.append(np.uint8(joint), found[1][:0:-1])
            down.send(positions, common, (positions > 0) & (own[positions - 1] < byte))
        if parts:
            positions, common = map(np.concatenate, zip(*parts))
            parts = [(positions[::-1], np.append(np.uint8(joint), common[:0:-1]))]
        if found or parts:
            yield tuple(map(np.concatenate, zip(*([found] if found else []), *parts)))

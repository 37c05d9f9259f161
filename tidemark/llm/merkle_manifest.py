"""A hash tree over documents, against which single documents can be checked.

Each document is a leaf. Documents of one group (a language) form a tree, and the groups' roots form
another above them. A parent is the SHA-256 of its children's digests, so a document can be checked against the
root with the digests beside its path alone.

A hash takes its input from left to right. Each parent therefore keeps a copy of its hash state before each
child: to learn what it would be with another child, the copy before that child takes in the new child and the
siblings to its right, and what lies to the left is never read again.

Trees of any size are built in blocks: a block is a subtree over at most `2 ** block_levels` nodes, which a task holds whole. The
roots of blocks are the nodes of the next blocks. What lies beside the path of a block is then handed down
again, so that every document is folded up to the root where its block is.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import written

FAN_OUT = 2

#: The siblings on one level of a path, to the left and to the right, as concatenated digests.
STEP = "struct<before: string, after: string>"
STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
PATHS = f"tree string, place bigint, steps array<{STEP}>"
MANIFEST = (
    "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
)


def digest_of(*values: Column) -> Column:
    """SHA-256 of values, each as its length in bytes, a colon and its text; NULL is a hyphen."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


class Parent:
    """A node above a run of children, with a copy of its hash state before each of them."""

    def __init__(self, children: list[str]):
        self.children = children
        self.states = []
        state = hashlib.sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def with_child(self, slot: int, digest: str) -> str:
        """The digest of this node if the child in `slot` had another digest."""
        state = self.states[slot].copy()
        state.update("".join([digest, *self.children[slot + 1 :]]).encode())
        return state.hexdigest()

    def beside(self, slot: int) -> dict[str, str]:
        return {"before": "".join(self.children[:slot]), "after": "".join(self.children[slot + 1 :])}


class Ancestor:
    """A parent above the block, as its path shows it: the hash state before the path's child, and what follows."""

    def __init__(self, step: dict[str, str]):
        self.state = hashlib.sha256(step["before"].encode())
        self.after = step["after"]

    def with_child(self, digest: str) -> str:
        state = self.state.copy()
        state.update((digest + self.after).encode())
        return state.hexdigest()


def _levels(size: int) -> int:
    """Levels of parents above `size` nodes."""
    return (size - 1).bit_length()


class Block:
    """The subtree above the nodes of one block, level by level."""

    def __init__(self, nodes: pa.Table, block_levels: int):
        self.nodes = nodes.sort_by("place")
        self.digest, self.levels = None, []
        digests = self.nodes["digest"].to_pylist()
        for _ in range(min(block_levels, _levels(self.nodes["size"][0].as_py()))):
            # A node without a partner has a parent of its own.
            parents = [Parent(digests[at : at + FAN_OUT]) for at in range(0, len(digests), FAN_OUT)]
            self.levels.append(parents)
            digests = [parent.digest for parent in parents]
        self.digest = digests[0]

    def path(self, at: int) -> Iterator[tuple[Parent, int]]:
        """The parents above node `at` of the block, each with the slot of the path's child."""
        for parents in self.levels:
            yield parents[at // FAN_OUT], at % FAN_OUT
            at //= FAN_OUT


def numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add `place`, the position from 0 of each row in its `tree` by `order`, and `size`, the rows of the tree.

    Rows are sorted by ranges, so that a tree of any size is spread over tasks. Where each range starts follows
    from their counts, of which there are a few for each task.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = written(ranges.withColumn("row_no", F.monotonically_increasing_id()), name)
    task = F.shiftright("row_no", 33).alias("task")
    counts = rows.groupBy("tree", task).agg(F.min("row_no").alias("first"), F.count("*").alias("own"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "tree", "task", (F.coalesce(F.sum("own").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("own").over(whole).alias("size"),
    )
    placed = rows.withColumn("task", task).join(starts, ["tree", "task"])
    return placed.withColumn("place", F.col("row_no") + F.col("shift")).drop("task", "row_no", "shift")


def _by_block(nodes: DataFrame, block_levels: int) -> GroupedData:
    return nodes.groupBy("tree", F.shiftright("place", block_levels).alias("block"))


def roots_of_blocks(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """The nodes (tree, place, size, digest), then the roots of their blocks, and so on up to one root for each tree."""

    def root(table: pa.Table) -> pa.Table:
        block = Block(table, block_levels)
        first = block.nodes.slice(0, 1).to_pylist()[0]
        above = {"place": first["place"] >> block_levels, "size": -(-first["size"] >> block_levels), "digest": block.digest}
        return pa.Table.from_pylist([{"tree": first["tree"]} | above])

    levels = [nodes.select("tree", "place", "size", "digest")]
    size = nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        roots = _by_block(levels[-1], block_levels).applyInArrow(root, "tree string, place bigint, size bigint, digest string")
        levels.append(written(roots, "block-roots"))
        size = -(-size >> block_levels)
    return levels


def paths_below(nodes: DataFrame, paths: DataFrame, block_levels: int) -> DataFrame:
    """(tree, place, steps): what lies beside the way up from each node, given that of the root of its block."""

    def extended(table: pa.Table, above: pa.Table) -> pa.Table:
        block, steps = Block(table, block_levels), above["steps"][0].as_py()
        own = [[parent.beside(slot) for parent, slot in block.path(at)] + steps for at in range(len(table))]
        return pa.table([block.nodes["tree"], block.nodes["place"], pa.array(own, STEPS)], ["tree", "place", "steps"])

    return _by_block(nodes, block_levels).cogroup(paths.groupBy("tree", "place")).applyInArrow(extended, PATHS)


def folded(leaves: DataFrame, paths: DataFrame, block_levels: int) -> DataFrame:
    """(doc_id, tree, leaf, proof_sha256, folded_root): each leaf's `found` digest folded up to the root."""

    def fold(table: pa.Table, above: pa.Table) -> pa.Table:
        block, steps = Block(table, block_levels), above["steps"][0].as_py()
        ancestors = [Ancestor(step) for step in steps]
        higher = "".join(step["before"] + step["after"] for step in steps)
        proofs, roots = [], []
        for at, digest in enumerate(block.nodes["found"].to_pylist()):
            siblings = []
            for parent, slot in block.path(at):
                digest = parent.with_child(slot, digest)
                siblings += parent.children[:slot] + parent.children[slot + 1 :]
            for ancestor in ancestors:
                digest = ancestor.with_child(digest)
            proofs.append(hashlib.sha256("".join([*siblings, higher]).encode()).hexdigest())
            roots.append(digest)
        kept = [block.nodes[name] for name in ("doc_id", "tree", "digest")]
        return pa.table([*kept, pa.array(proofs), pa.array(roots)], ["doc_id", "tree", "leaf", "proof_sha256", "folded_root"])

    schema = "doc_id bigint, tree string, leaf string, proof_sha256 string, folded_root string"
    return _by_block(leaves, block_levels).cogroup(paths.groupBy("tree", "place")).applyInArrow(fold, schema)


def check_documents(
    documents: DataFrame, found: dict[str, Column] | None = None, block_levels: int = 12
) -> DataFrame:
    """The manifest of `documents`, and whether what was found later still agrees with it.

    `found` gives columns as they are now, as expressions over `documents`; without it nothing has changed. Returns per
    document: doc_id, leaf, subroot (of its language), root, proof_sha256 (of the digests beside its path, upward
    and from left to right), folded_root (the root that follows from the document as found and those digests)
    and verified (whether that is the root).

    A leaf covers doc_id, source, lang, n_chars and text. Leaves of a language ascend by doc_id; NULL ids come first, and
    rows of one id are in the order of their leaves. NULL is a language of its own, before the others. Repeated rows are
    leaves each. An empty table gives no rows. Other columns of `documents` are not read.
    """
    covered = {name: F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")}
    # Written first: sorting by ranges reads its input twice, which should not be the texts.
    digests = written(
        documents.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            # Text that sorts as languages do, NULL first.
            F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
            digest_of(*covered.values()).alias("digest"),
            digest_of(*(covered | (found or {})).values()).alias("found"),
        ),
        "digests",
    )
    leaves = numbered(digests, ["doc_id", "digest"], "leaves")
    levels = roots_of_blocks(leaves, block_levels)
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest")
    members = numbered(subroots, ["member"], "subroots")
    upper = roots_of_blocks(members, block_levels)
    top = upper[-1].first()
    if top is None:
        return documents.sparkSession.createDataFrame([], MANIFEST)

    none = F.array().cast(f"array<{STEP}>")
    paths = upper[-1].select("tree", "place", none.alias("steps"))
    for nodes in reversed(upper[:-1]):
        paths = paths_below(nodes, paths, block_levels)
    paths = paths.join(members, ["tree", "place"]).select(F.col("member").alias("tree"), F.lit(0).cast("bigint").alias("place"), "steps")
    for nodes in reversed(levels[1:-1]):
        paths = paths_below(nodes, paths, block_levels)
    checked = folded(leaves, paths, block_levels).join(subroots.select(F.col("member").alias("tree"), F.col("digest").alias("subroot")), "tree")
    return checked.select(
        "doc_id", "leaf", "subroot", F.lit(top["digest"]).alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == top["digest"]).alias("verified"),
    )

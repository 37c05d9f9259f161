"""Hash trees, whitening and length buckets against plain versions, on small made-up rows with odd cases."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import length_buckets, merkle_manifest, whitening

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# --- hash trees ---

DOCUMENT = "doc_id long, source string, lang string, n_chars long, text string, place int, tree string, digest int, size int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(doc_id, source, lang, n_chars, text):
    values = (None if x is None else str(x) for x in (doc_id, source, lang, n_chars, text))
    return sha(*("-" if x is None else f"{len(x.encode())}:{x}" for x in values))


def plain_tree(digests):
    """The root, and for each digest the (left, right) siblings of each level."""
    paths, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for path, i in zip(paths, at):
            run = digests[i - i % 2 : i - i % 2 + 2]
            path.append((run[: i % 2], run[i % 2 + 1 :]))
        digests = [sha(*digests[i : i + 2]) for i in range(0, len(digests), 2)]
        at = [i // 2 for i in at]
    return digests[0], paths


def plain_manifest(rows, changed):
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(*r)))
        trees[name] = plain_tree([plain_leaf(*r) for r in groups[name]])
    root, above = plain_tree([trees[name][0] for name in names])
    out = []
    for name, higher in zip(names, above):
        subroot, paths = trees[name]
        for row, path in zip(groups[name], paths):
            digest = plain_leaf(*changed(row))
            for left, right in path + higher:
                digest = sha(*left, digest, *right)
            proof = sha(*(x for left, right in path + higher for x in left + right))
            out.append((row[0], plain_leaf(*row), subroot, root, proof, digest, digest == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("levels", [1, 2, 12])
@pytest.mark.parametrize("languages", [1, 5])
def test_manifest_equals_plain_trees_of_any_block_size(spark, levels, languages):
    chance = random.Random(levels)
    names = [None, "", "de", "én", "\U0001f600"][:languages]
    rows = [(i, chance.choice([None, "", "s"]), chance.choice(names), chance.choice([None, 3]), "é" * (i % 3)) for i in range(41)]
    rows += [(None, None, None, None, None)] * 2 + [rows[5]] * 3 + [(5, "other", "only", 1, "one of its language")]
    found = F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    documents = spark.createDataFrame([(*r, 1, "x", 1, 1) for r in rows], DOCUMENT)
    result = merkle_manifest.check_documents(documents, {"n_chars": found}, block_levels=levels)

    def changed(row):
        hit = row[0] is not None and row[0] % 3 == 0 and row[3] is not None
        return (*row[:3], row[3] + 1, row[4]) if hit else row

    assert sorted((tuple(r) for r in result.collect()), key=repr) == plain_manifest(rows, changed)


def test_manifest_of_one_document_and_of_none(spark):
    row = (1, "s", "en", 1, "a")
    one = merkle_manifest.check_documents(spark.createDataFrame([(*row, 1, "x", 1, 1)], DOCUMENT)).collect()
    leaf = plain_leaf(*row)
    assert [tuple(r) for r in one] == [(1, leaf, leaf, leaf, sha(), leaf, True)]
    assert merkle_manifest.check_documents(spark.createDataFrame([], DOCUMENT)).collect() == []


# --- whitening ---

VECTOR = "vec_id long, embedding array<float>, parts int, i int, n int"


def test_whitening_equals_an_eigendecomposition_of_all_usable_vectors(spark):
    chance = np.random.default_rng(3)
    usable = (chance.normal(size=(300, 6)) @ np.diag([9, 5, 3, 2, 1, 0.5])).astype("float32")
    usable[:, 5] = usable[:, 0]  # one dimension repeats another
    rows = [(i, x.tolist()) for i, x in enumerate(usable)]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6), (903, [float("-inf")] * 6), (904, [1.0]), (905, [])]
    result = whitening.whiten(spark.createDataFrame([(*r, 1, 1, 1) for r in rows + odd], VECTOR)).collect()
    whole = np.floor(usable.astype(float) * 64).astype(int) + 1_000_000
    centred = whole - whole.mean(axis=0)
    values = np.linalg.eigvalsh(centred.T @ centred / 300)[::-1]
    assert len(result) == 300 * 5 and {r.component for r in result} == {1, 2, 3, 4, 5}
    white = np.zeros((300, 5))
    for r in result:
        white[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 300 and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.deviation == sum((300 * int(x) - int(s)) ** 2 for x, s in zip(whole[r.vec_id], whole.sum(axis=0)))
    assert np.abs(white.T @ white / 300 - np.eye(5)).max() < 1e-9
    # Whitened coordinates and their variances give the centred vectors back.
    directions = np.linalg.lstsq(white * np.sqrt(values[:5]), centred, rcond=None)[0]
    assert np.abs(directions @ directions.T - np.eye(5)).max() < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    for rows in ([], [(1, [2.0, 3.0])], [(1, [2.0, 3.0]), (2, [2.0, 3.0])], [(1, None)], [(1, [])]):
        assert whitening.whiten(spark.createDataFrame([(*r, 1, 1, 1) for r in rows], VECTOR)).collect() == []


def test_huge_entries_do_not_overflow(spark):
    rows = [(1, [3e38, 1.0]), (2, [-3e38, 2.0]), (2, [0.0, 5.0])]
    result = whitening.whiten(spark.createDataFrame([(*r, 1, 1, 1) for r in rows], VECTOR)).collect()
    assert {r.vec_id for r in result} == {1, 2} and all(np.isfinite(r.whitened) for r in result)
    assert all(r.deviation is None or r.deviation >= 0 for r in result)


@pytest.mark.parametrize("width", [1, 2, 7, 64])
def test_jacobi_on_the_cholesky_factor_keeps_small_eigenvalues_exact(width):
    chance = np.random.default_rng(width)
    rotation = np.linalg.qr(chance.normal(size=(width, width)))[0]
    wanted = 10.0 ** -np.linspace(0, 6, width)
    values, vectors = whitening.eigen((rotation * wanted) @ rotation.T)
    assert np.allclose(values, wanted, rtol=1e-8)
    assert np.abs(vectors.T @ vectors - np.eye(width)).max() < 1e-12


# --- length buckets ---


def test_each_id_lies_in_one_sequence_of_a_power_of_two(spark):
    chance = random.Random(2)
    parts = ["don't", "IT'S", "aa,", "<|endoftext|>", "ΣΑΣ", "é", "é", "日本。本", "\n", "\xa0", "\x1c", "12²", "'", "  "]
    texts = [None, "", " ", "a" * 3000, "b " * 9000] + ["".join(chance.choices([*parts, " "], k=chance.randint(1, 60))) for _ in range(200)]
    rows = [(i, text, 1, 1) for i, text in enumerate(texts)] + [(None, "x", 1, 1), (3, "twice", 1, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length int, task int").repartition(5)
    pieces = length_buckets.length_buckets(documents, VOCABULARY, longest=256).collect()
    library = Tokenizer.from_file(VOCABULARY)
    wanted = sorted([*library.encode(text or "", add_special_tokens=False).ids, 1] for _, text, *_ in rows)
    texts_ids = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.length == len(ids) and p.length & (p.length - 1) == 0 and p.length <= 256
        texts_ids[p.doc_id, p.doc_tokens].append((p.start, ids))
    found = []
    for (_, tokens), own in texts_ids.items():
        assert [start for start, _ in own] == [sum(len(x) for _, x in own[:i]) for i in range(len(own))]
        found.append([x for _, ids in own for x in ids])
        assert len(found[-1]) == tokens
    assert sorted(found) == wanted
    # Numbers have no gaps and ascend with the length.
    ordered = sorted(pieces, key=lambda p: p.sequence_id)
    assert [p.sequence_id for p in ordered] == list(range(len(pieces)))
    assert [p.length for p in ordered] == sorted(p.length for p in pieces)


def test_checksums_and_odd_tables_of_sequences(spark):
    schema = "doc_id long, text string"
    found = length_buckets.piece_digests(spark.createDataFrame([(4, None)], schema), VOCABULARY).collect()
    assert [tuple(r) for r in found] == [(4, 0, 1, zlib.crc32(b"\1\0\0\0"), 1, 0, 0)]
    assert length_buckets.piece_digests(spark.createDataFrame([], schema), VOCABULARY).collect() == []
    with pytest.raises(ValueError):
        length_buckets.length_buckets(spark.createDataFrame([], schema), VOCABULARY, longest=100)

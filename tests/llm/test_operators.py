"""The corpus operators against brute-force versions, on small made-up rows with odd cases."""

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import (
    bit_sliced_search,
    mixing,
    packing,
    quartile_digest,
    repeats,
    sentencepiece_bpe,
    simhash,
    suffix_dedup,
    toxicity,
    warc,
    word_window_dedup,
)
from tidemark.llm.induced_sorting import sorted_suffixes
from tidemark.llm.text_arrays import mix, text_slices

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

# `score`, `bucket`, `row`, `copy_no` and `rest` are names that operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, bucket int, row int, copy_no int, rest int"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), 7, 7, 7, 7, 7) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts: empty, white space only, repeated runs, shared passages, very long, many copies."""
    chance = random.Random(5)
    words = ["aa", "b", "the", "é", "日本", "x" * 40]
    passages = [" ".join(chance.choice(words) for _ in range(40)) for _ in range(4)]
    rows = [(0, None, "a"), (1, "", "a"), (2, " \n\t ", None), (3, "one", "b"), (4, "a " * 3000, "b")]
    rows += [(i, passages[0], "hot") for i in range(10, 260)]
    for i in range(300, 500):
        parts = [chance.choice([*passages, str(chance.random()), chance.choice(words)]) for _ in range(chance.randint(1, 5))]
        rows.append((i, chance.choice([" ", "\n", "  "]).join(parts), "mixed"))
    return rows


def test_archives_keep_every_page(spark):
    pages = [(1, "http://a/ b", "x" * 3_000_000), (2, None, None), (3, "u", ""), (4, "u", "é"), (5, "u", "é"), (None, "u", "é")]
    found = warc.archive_round_trip(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    first = {None: 2, "": 2, "é": 4}
    assert len(found) == len(pages)
    by_id = {x.page_id: x for x in found}
    for page_id, _, html in pages:
        data = (html or "").encode()
        other = first.get(html, page_id)
        expected = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if other == page_id else "revisit")
        row = by_id[page_id]
        assert (row.payload_bytes, row.payload_digest, row.record_type) == expected
        assert row.refers_to == (None if other == page_id else other)


def test_large_payloads_come_in_chunks(spark):
    pages = spark.createDataFrame([(1, "u", "ab" * 1_500_000)], "page_id long, url string, html string")
    archives = warc.write_archives(warc.mark_revisits(pages), warc.shared_folder(spark, "test-warc"))
    chunks = warc.read_chunks(archives).orderBy("chunk_no").collect()
    assert [len(x.content) for x in chunks] == [1 << 20, 1 << 20, 3_000_000 - (2 << 20)]
    assert b"".join(x.content for x in chunks) == b"ab" * 1_500_000


def test_ids_equal_those_of_the_library(spark, corpus):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    chance = random.Random(1)
    odd = ["".join(chance.choice(" ▁  aeinrst<s>/é日\n\t\0ﬁ🙂") for _ in range(chance.randint(0, 60))) for _ in range(500)]
    rows = corpus + [(1000 + i, t, "odd") for i, t in enumerate(odd)]
    texts = {i: t or "" for i, t, _ in rows}
    for row in sentencepiece_bpe.encode_and_decode(documents(spark, rows), MODEL).collect():
        ids = library.encode(texts[row.doc_id], add_bos=True, add_eos=True)
        assert (row.ids, row.decoded, row.matches_library) == (ids, library.decode(ids), True)


def test_wrong_ids_of_a_part_do_not_reach_the_result():
    model = sentencepiece_bpe.read_model(MODEL)
    own = sentencepiece_bpe.Encoder(model)
    own["there"] = own["other"]  # a deliberate fault for this test
    texts = ["hello there", "hello", "there"]
    expected = [np.array(own.library.encode(x, add_bos=True, add_eos=True), "<u4").tobytes() for x in texts]
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text": texts})
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sentencepiece_bpe, "encoder", lambda _: own)
        for _, ids, decoded, right in sentencepiece_bpe._coded(iter([batch, batch]), model):
            assert (ids, decoded, right) == (expected, texts, [False, True, False])


def test_packing_loses_no_token(spark, corpus):
    encoder = packing.WordEncoder(open(RANKS, "rb").read())
    expected = {i: encoder.library.encode_ordinary(t or "") + [encoder.end] for i, t, _ in corpus}
    pieces = {}
    for row in packing.pack_documents(documents(spark, corpus), RANKS, length=128).collect():
        assert len(row.input_ids) == len(row.position_ids) == 128
        for doc, at, a, b in zip(row.doc_ids, row.piece_starts, row.cu_seqlens, row.cu_seqlens[1:]):
            pieces[doc, at] = row.input_ids[a:b]
            assert row.position_ids[a:b] == list(range(b - a))
    for doc, ids in expected.items():
        assert sum((pieces[key] for key in sorted(k for k in pieces if k[0] == doc)), []) == ids


def test_best_fit_takes_the_fullest_sequence_that_has_room():
    chance = random.Random(2)
    sizes = [chance.randint(1, 50) for _ in range(500)]
    room, expected = [], []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [r for r in room if r >= sizes[i]]
        if fits:
            room.remove(min(fits))
            expected.append(min(fits))
            room.append(min(fits) - sizes[i])
        else:
            room.append(50 - sizes[i])
    packed = packing.best_fit_decreasing(sizes, 50)
    assert sorted(sum(packed, [])) == list(range(500))
    assert sorted(50 - sum(sizes[i] for i in x) for x in packed) == sorted(room)


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_are_exact(spark, corpus):
    found = {x.doc_id: x for x in simhash.near_duplicates(documents(spark, corpus)).collect()}
    values = {i: reference_fingerprint(t or "") for i, t, _ in corpus}
    group = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for i in values:
            least = min(group[j] for j in values if bin(values[i] ^ values[j]).count("1") <= 3)
            changed |= least < group[i]
            group[i] = min(group[i], least)
    assert {i: (f"{values[i]:016x}", group[i]) for i in values} == {i: (x.fingerprint, x.component_id) for i, x in found.items()}


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    chance = random.Random(10)
    a, b, c, d = (" ".join(str(chance.random()) for _ in range(60)) for _ in range(4))
    rows = [(1, a, "x"), (1, a, "x"), (1, a, "y"), (1, a.replace(" ", "  "), "x"), (2, a, "x"), (None, a, "x")]
    rows += [(None, b, "x"), (None, b, "x"), (None, b, "y"), (5, c, "x"), (5, d, "x"), (6, d, "x")]
    found = simhash.keep_one_of_each_group(documents(spark, rows)).collect()
    assert sorted((x.doc_id or 0, x.text.split()) for x in found) == sorted([(1, a.split()), (0, b.split()), (5, c.split()), (5, d.split())])


def test_every_close_pair_of_a_dense_shard_is_connected():
    chance = np.random.default_rng(3)
    centres = chance.integers(0, 1 << 63, 40, np.uint64)
    flips = np.uint64(1) << chance.integers(0, 64, (3000, 5), np.uint64)
    points = np.unique(centres[chance.integers(0, 40, 3000)] ^ np.bitwise_xor.reduce(flips, axis=1))
    roots = {int(p): int(p) for p in points}

    def find(x):
        while roots[x] != x:
            x = roots[x]
        return x

    for half in simhash.HALVES:
        for a, b in simhash.search(points, half):
            for x, y in zip(a.tolist(), b.tolist()):
                roots[max(find(x), find(y))] = min(find(x), find(y))
    for i, point in enumerate(points):
        for other in points[np.bitwise_count(points ^ point) <= 3]:
            assert find(int(point)) == find(int(other))


def test_toxicity_is_learnt_from_the_labels_outside_the_held_out_third(spark):
    # Invented words stand for insults.
    chance = random.Random(4)
    rows, labels = [(0, None, "a"), (1, "", "a")], []
    for i in range(2, 1500):
        toxic = chance.random() < 0.2
        words = [f"w{chance.randint(0, 300)}" for _ in range(chance.randint(20, 80))]
        if toxic:
            words[chance.randrange(len(words))] = chance.choice(["blargh", "Snorfle!", "zonk"])
        rows.append((i, " ".join(words), "a"))
        labels.append((i, int(toxic)))
    table = spark.createDataFrame(labels + [(None, 1), (5, None)], "doc_id long, toxic int")
    docs = documents(spark, rows)
    found = {x.doc_id: x for x in toxicity.score_documents(docs, table).collect()}
    assert len(found) == len(rows)
    assert all(x.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, x in found.items())
    held = [(found[i].predicted, toxic) for i, toxic in labels if found[i].held_out]
    assert sum(p == t for p, t in held) / len(held) > 0.97
    kept = toxicity.without_toxic(docs, table)
    assert kept.columns == docs.columns
    assert {x.doc_id for x in kept.collect()} == {i for i, x in found.items() if not x.predicted}


@pytest.fixture(params=[repeats.MAX_BITS, 0], ids=["sketch", "full sketch"])
def sketch_size(request, monkeypatch):
    """Once with the usual sketch, once as in a corpus that fills the largest one."""
    monkeypatch.setattr(repeats, "MAX_BITS", request.param)


def test_repeated_words_go_and_first_ones_stay(spark, corpus, sketch_size):
    first = {}
    split = {i: (t or "").encode().split() for i, t, _ in corpus}
    for i, words in sorted(split.items()):
        for at in range(len(words) - 19):
            first.setdefault(tuple(words[at : at + 20]), (i, at))
    for row in word_window_dedup.remove_repeated_words(documents(spark, corpus)).collect():
        words = split[row.doc_id]
        gone = set()
        for at in range(len(words) - 19):
            if first[tuple(words[at : at + 20])] != (row.doc_id, at):
                gone.update(range(at, at + 20))
        kept = b" ".join(w for at, w in enumerate(words) if at not in gone)
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(words), len(gone), hashlib.sha256(kept).hexdigest())


def check_repeated_bytes(spark, corpus):
    first = {}
    data = {i: (t or "").encode() for i, t, _ in corpus}
    for i, text in sorted(data.items()):
        for at in range(len(text) - 49):
            first.setdefault(text[at : at + 50], i)
    docs = documents(spark, corpus)
    left = {x.doc_id: x for x in suffix_dedup.without_repeats(docs).collect()}
    for row in suffix_dedup.removal_digests(docs).collect():
        text, gone = data[row.doc_id], set()
        for at in range(len(text) - 49):
            if first[text[at : at + 50]] < row.doc_id:
                gone.update(range(at, at + 50))
        kept = bytes(x for at, x in enumerate(text) if at not in gone)
        spans = sum(at - 1 not in gone for at in gone)
        expected = (len(text), len(gone), spans, hashlib.sha256(kept).hexdigest())
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == expected
        assert left[row.doc_id].text == kept.decode(errors="ignore")
        assert left[row.doc_id].n_chars == len(left[row.doc_id].text) and left[row.doc_id].bucket == 7


def test_repeated_bytes_go_from_later_documents(spark, corpus, sketch_size):
    check_repeated_bytes(spark, corpus)


@pytest.mark.parametrize("size", [400, 4000])
def test_single_anchors_stay_out_however_full_the_sketch_is(spark, monkeypatch, size):
    monkeypatch.setattr(repeats, "MAX_BITS", 16)
    chance = random.Random(3)
    texts = [" ".join(f"{chance.getrandbits(40):x}" for _ in range(500)) for _ in range(size)]
    rows = [(i, text, "a") for i, text in enumerate([*texts, texts[7]])]
    keyed = repeats.with_keys(documents(spark, rows))
    anchors, slices = word_window_dedup.anchor_keys, word_window_dedup.text_slices
    keyed, sketch = repeats.prefiltered(keyed, anchors, slices, size * 500 // 7)

    def passing(batches):
        for batch in slices(batches):
            keys, texts = anchors(batch)
            again = texts[repeats.may_repeat(sketch.value, keys, batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(again))], ["doc_id"])

    found = keyed.mapInArrow(passing, "doc_id long").groupBy("doc_id").count().collect()
    assert {x.doc_id for x in found} == {7, size}
    assert len({x["count"] for x in found}) == 1


def around_a_common_phrase(size):
    """Made-up texts of their own with one phrase in each, and in some a longer passage twice."""
    chance = random.Random(9)
    phrase, passage = "all rights reserved by the owner of this", "".join(chance.choice("abcdef ") for _ in range(70))
    rows = []
    for i in range(size):
        own = ["".join(chance.choice("ghijklmnop ") for _ in range(60)) for _ in range(4)]
        middle = phrase + passage if i % 5 == 0 else phrase
        rows.append((i, own[0] + middle + own[1] + (middle if i % 5 == 0 else "") + own[2], "a"))
    return rows


def test_copies_within_documents_go_around_common_phrases(spark):
    check_repeated_bytes(spark, around_a_common_phrase(1500))


def test_text_around_a_common_phrase_does_not_meet_in_one_bucket(spark, monkeypatch):
    dealt, exchanged = [], repeats.exchanged
    monkeypatch.setattr(repeats, "exchanged", lambda rows, size: dealt.append(rows) or exchanged(rows, size))
    docs = documents(spark, around_a_common_phrase(3000))
    suffix_dedup.find_repeats(docs, 65, repeats.text_size(docs))
    assert len(dealt) == 2
    for rows in dealt:
        sizes = [x[1] for x in rows.groupBy("bucket").agg(F.sum(F.octet_length("records"))).collect()]
        assert max(sizes, default=0) < 40_000


def test_removed_runs_are_dealt_by_task_and_not_by_shard(spark):
    docs = documents(spark, around_a_common_phrase(3000))
    removed = suffix_dedup.find_repeats(docs, 65, 1 << 27)  # as many shards as a corpus of this size has
    tasks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert 0 < removed.count() <= 65 * tasks


@pytest.mark.parametrize("cells", [1, 1 << 20])
def test_a_sketch_knows_which_anchors_repeat(spark, monkeypatch, cells):
    monkeypatch.setattr(repeats, "HELD_CELLS", cells)
    texts = [str(i) for i in range(3000)] + [str(i) for i in range(0, 3000, 3)] + ["7"] * 300
    keys = {x: mix(np.array([int(x)], np.uint64))[0] for x in texts}

    def anchors(batch):
        return np.array([keys[x] for x in batch.column("text").to_pylist()], np.uint64)

    table = spark.createDataFrame([(x,) for x in texts], "text string").repartition(5)
    sketch = repeats.count_anchors(table, anchors, text_slices, 1 << 22).value
    asked = np.array([keys[str(i)] for i in range(3000)])
    assert np.flatnonzero(sketch.repeated(asked)).tolist() == [i for i in range(3000) if i % 3 == 0 or i == 7]
    assert np.flatnonzero(sketch.common(asked)).tolist() == [7]


@pytest.mark.parametrize("memory", [100, 1 << 30])
def test_suffixes_are_sorted_with_their_common_prefixes(memory):
    chance = random.Random(6)
    for _ in range(60):
        text = np.array([chance.randint(0, 3) for _ in range(chance.randint(1, 200))] + [1, 0], np.uint8)
        data = text.tobytes() + bytes(12)
        parts = list(sorted_suffixes(text, 12, memory))[::-1]
        order = np.concatenate([x[0] for x in parts]).tolist()
        common = np.concatenate([x[1] for x in parts]).tolist()
        assert sorted(order) == list(range(len(text) - 1))
        keys = [data[p : p + 12] for p in order]
        assert keys == sorted(keys)
        for a, b, shared in zip(keys, keys[1:], common[1:]):
            assert shared == len(os.path.commonprefix([a, b]))


def test_top_k_equals_brute_force(spark):
    chance = np.random.default_rng(7)
    vectors = chance.normal(size=(700, 6)).round(1)
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1100, [float("nan")] * 6), (1200, [None] * 6), (1300, []), (None, [1.0] * 6), (1400, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    whole = np.floor(1024 * vectors.astype(np.float32).astype(float)).astype(int)
    expected = []
    for q in range(0, 700, 100):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        expected += [(q, rank + 1, i, scores[i]) for rank, i in enumerate(best)]
    found = bit_sliced_search.top_k(table, F.col("vec_id") % 100 == 0).collect()
    assert sorted(tuple(x) for x in found) == expected


def test_sources_reach_their_target_weights(spark):
    docs = documents(spark, [(i, f"t{i}", "big" if i % 4 else None) for i in range(8000)])
    mixed = mixing.mix_sources(docs, weights={"big": 1.0, None: 1.0})
    assert sorted(mixed.columns) == sorted(docs.columns)
    counts = {x.source: x["count"] for x in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 4000) < 250 and abs(counts[None] - 4000) < 350
    repeats = mixed.where("source is null").groupBy("doc_id").count().groupBy("count").count().collect()
    shares = {x[0]: x[1] / 2000 for x in repeats}
    assert abs(shares[1] - 2 * np.exp(-2)) < 0.04 and abs(shares[2] - 2 * np.exp(-2)) < 0.04
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs, weights={"big": 1.0, None: 1.0}).collect())


def test_digests_tell_edits_from_other_documents(spark):
    chance = random.Random(8)
    rows = [(3 * i, " ".join("".join(chance.choice("etaoinshrdlcumwfgypbvk") for _ in range(5)) for _ in range(150)), "a") for i in range(60)]
    rows += [(200, None, "a"), (201, "", "a"), (202, "é", "a")]
    texts = [t or "" for _, t, _ in rows]
    found = {x.doc_id: x for x in quartile_digest.compare_with_edits(documents(spark, rows)).collect()}
    assert len(found) == len(rows)
    for (doc, _, _), text, following in zip(rows, texts, texts[1:] + texts[:1]):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert (found[doc].n_chars, found[doc].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert min(found[3 * i].near_edited for i in range(59)) > max(found[3 * i].near_next for i in range(59))
    assert found[200].fingerprint == found[201].fingerprint and found[200].near_next == 1


def test_empty_tables_and_repeated_rows(spark, corpus):
    twice = documents(spark, [*corpus[:40], *corpus[:40], (None, "no id", None), (None, None, None)])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for operator in (
        lambda d: sentencepiece_bpe.token_digests(d, MODEL),
        simhash.near_duplicates,
        lambda d: toxicity.score_documents(d, labels),
        word_window_dedup.remove_repeated_words,
        suffix_dedup.removal_digests,
        suffix_dedup.without_repeats,
        quartile_digest.compare_with_edits,
    ):
        assert operator(twice.limit(0)).count() == 0
        assert len(operator(twice).collect()) == 82
    assert mixing.mix_sources(twice.limit(0)).count() == packing.pack_documents(twice.limit(0), RANKS).count() == 0
    assert simhash.keep_one_of_each_group(twice).count() > 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_round_trip(pages).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert bit_sliced_search.top_k(vectors, F.col("vec_id") % 100 == 0).count() == 0


@pytest.mark.parametrize("space", [" ", "\n", " \n\t", "\xa0"])
def test_packing_keeps_very_long_runs_of_white_space(space):
    with open(RANKS, "rb") as file:
        encoder = packing.WordEncoder(file.read())
    short, long = (f"a b{space * (n // len(space))}word{space}end" for n in (60_000, 3_000_000))
    assert encoder.encode(short).tolist() == [*encoder.library.encode_ordinary(short), encoder.end]
    assert encoder.library.decode(encoder.encode(long)[:-1].tolist()) == long


def test_stages_keep_columns_with_the_names_they_use(spark):
    rows = [(1, "good text here", "a", 1), (2, "good text here", "b", 2), (3, "other words are here", "c", 3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, ROW_HASH string, Score int")
    kept = simhash.keep_one_of_each_group(table)
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]] and kept.columns == table.columns
    accepted = toxicity.without_toxic(table, spark.createDataFrame([], "doc_id long, toxic int"))
    assert sorted(map(tuple, accepted.collect())) == rows and accepted.columns == table.columns


def test_toxicity_does_not_depend_on_the_order_of_rows(spark):
    chance = random.Random(1)
    rows = [(i, " ".join(chance.choices(["bad", "good", "a", "b", "c"], k=8)), int(i % 3 == 0)) for i in range(300)]
    found = []
    for seed in (1, 2):
        chance.shuffle(rows)
        table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(seed + 2)
        found.append(toxicity.train(table.drop("toxic"), table.drop("text"), F.lit(True)))
    assert found[0].any() and (found[0] == found[1]).all()


def test_learning_equals_one_coordinate_at_a_time():
    """FTRL-proximal as published, over dictionaries."""
    chance = random.Random(4)
    examples = [(chance.sample(range(1, 9), 3), chance.randint(0, 1)) for _ in range(60)]
    z, n = dict.fromkeys(range(9), 0.0), dict.fromkeys(range(9), 0.0)

    def weight(i):
        penalty = toxicity.L1 if i else 0.0
        if abs(z[i]) <= penalty:
            return 0.0
        return -(z[i] - (penalty if z[i] > 0 else -penalty)) / ((toxicity.SMOOTHING + n[i] ** 0.5) / toxicity.RATE)

    order = np.random.default_rng(0)
    for _ in range(toxicity.PASSES):
        for k in order.permutation(len(examples)):
            at, label = [*examples[k][0], 0], examples[k][1]
            own = {i: weight(i) for i in at}
            error = 1 / (1 + np.exp(-sum(own.values()))) - label
            for i in at:
                step = ((n[i] + error**2) ** 0.5 - n[i] ** 0.5) / toxicity.RATE
                z[i] += error - step * own[i]
                n[i] += error**2
    found = toxicity.fit([(np.array([*at, 0], np.int32), label) for at, label in examples])
    assert np.allclose(found[:9], [weight(i) for i in range(9)]) and not found[9:].any()


def test_a_fault_in_merging_is_reported_and_repaired(monkeypatch):
    encoder = sentencepiece_bpe.Encoder(sentencepiece_bpe.read_model(MODEL))
    assert encoder.encode_checked(["some words"])[1] == [True]
    encoder.clear()
    monkeypatch.setattr(encoder, "merge_short", list)
    assert encoder.encode(["some words"]) != [np.array(encoder.library.encode("some words"), "<u4").tobytes()]
    ids, right = encoder.encode_checked(["some words"])
    assert right == [False] and np.frombuffer(ids[0], "<u4").tolist() == encoder.library.encode("some words")

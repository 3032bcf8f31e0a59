"""Operators on whole corpora: duplicates, shards, mixtures and packing. All texts are made up."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from pedalflow.llm import exact_dedup, jobs, mixing, packing, sharding, simhash

DOCS = "doc_id long, text string, source string, kept string"


def test_exact_duplicates(spark):
    made = [(1, "a", None, "x"), (2, "a", None, "x"), (2, "a", "s", "x"), (3, "b", None, None), (4, None, None, None),
            (5, "", None, None), (None, "a", None, None), (6, "c" * 200 + "1", None, None), (7, "c" * 200 + "2", None, None),
            (8, " a", None, None), (None, "only", None, None)]
    docs = spark.createDataFrame(made, DOCS)
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_duplicates(docs).collect())
    assert got == Counter([
        (1, 2, 4, False), (2, 2, 4, True), (2, 2, 4, False), (None, 2, 4, False), (3, 3, 1, True), (4, 5, 2, False),
        (5, 5, 2, True), (6, 6, 1, True), (7, 7, 1, True), (8, 8, 1, True), (None, None, 1, True)])
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.text or "" for r in left.collect()) == sorted({r[1] or "" for r in made})


def reachable(prints, bits):
    """The smallest member of each fingerprint's component, by comparing all pairs."""
    label = {p: p for p in prints}

    def root(p):
        while label[p] != p:
            p = label[p]
        return p
    for a, b in combinations(prints, 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= bits:
            x, y = sorted((root(a), root(b)))
            label[y] = x
    return {p: root(p) for p in prints}


def test_close_fingerprints_are_all_linked(spark, monkeypatch):
    rng = random.Random(3)
    seeds = [rng.getrandbits(64) for _ in range(60)]
    prints = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for s in seeds[:20] for _ in range(12)}
    prints |= set(seeds) | {0, 1, 3, 7, 31}
    prints = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(prints)], "doc_id long, fingerprint long")
    want = reachable(prints, 2)
    first = defaultdict(lambda: len(prints))
    for i, p in enumerate(prints):
        first[want[p]] = min(first[want[p]], i)
    for dense in (simhash.DENSE, 2):
        monkeypatch.setattr(simhash, "DENSE", dense)
        got = {r.fingerprint: r.component_id for r in simhash.near_duplicates(rows).collect()}
        assert got == {p: first[want[p]] for p in prints}


def test_one_near_duplicate_stays(spark):
    words = [f"w{i}" for i in range(400)]
    made = [(i, " ".join([*words[:390], f"v{i}", *words[391:]]), None, None) for i in range(5)]
    made += [(2, made[0][1], None, None), (9, "another text altogether", None, None), (None, None, None, None)]
    docs = spark.createDataFrame(made, DOCS)
    marked = {r.doc_id: r.component_id for r in simhash.mark_near_duplicates(docs).collect()}
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted({str(c) for c in marked.values()})
    assert marked[9] == 9 and marked[None] is None


def test_unrelated_texts_with_missing_or_shared_ids_stay(spark):
    texts = [" ".join(f"w{d}x{i}" for i in range(50)) for d in range(6)]
    made = [(None if d < 3 else 7, text, None, None) for d, text in enumerate(texts) for _ in range(2)]
    left = simhash.drop_near_duplicates(spark.createDataFrame(made, DOCS)).collect()
    assert sorted(r.text for r in left) == sorted(texts)


def test_shards_hold_the_mixture(spark):
    made = [(i, "big" if i % 3 else ("small" if i % 2 else None), i * 7919 % 1000, 1) for i in range(1003)]
    docs = spark.createDataFrame([*made, (None, None, None, None)], "doc_id long, source string, text_crc32 long, shard int")
    docs = docs.drop("shard")
    got = sharding.interleave_shards(docs, 8).collect()
    assert Counter(r.doc_id for r in got) == Counter([r[0] for r in made] + [None])
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    sizes = [len(s) for s in shards.values()]
    assert len(shards) == 8 and max(sizes) - min(sizes) <= 1
    for rows in shards.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    for source in ("big", "small", None):
        counts = [sum(r.source == source for r in rows) for rows in shards.values()]
        assert max(counts) - min(counts) <= 2
    assert {tuple(r) for r in sharding.interleave_shards(docs.repartition(5), 8).collect()} == {tuple(r) for r in got}


def test_small_sources_are_spread_over_shards(spark):
    made = [(i, "big" if i < 700 else f"small{i}", i) for i in range(1000)]
    made += [(i, f"pair{i // 2}", i) for i in range(1000, 1400)]
    docs = spark.createDataFrame(made, "doc_id long, source string, text_crc32 long")
    got = sharding.interleave_shards(docs, 8).collect()
    for kind, rows in (("big", 700), ("small", 300), ("pair", 400)):
        counts = Counter(r.shard for r in got if r.source.startswith(kind))
        assert all(0.6 * rows / 8 < counts[shard] < 1.4 * rows / 8 for shard in range(8))
    assert set(Counter(r.shard for r in got).values()) == {175}


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Hand out what is over again and again until no source is above its limit."""
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    capped = set()
    while True:
        rest = share * sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        free = [s for s in order if s not in capped]
        target = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if target[s] > most * sizes[s]}
        if not over:
            return target | {s: most * sizes[s] for s in capped}
        capped |= over


def test_targets_and_taken_words(spark):
    rng = random.Random(5)
    made = [(i, "w " * rng.randint(1, 40), rng.choice(["a", "b", "B", "é", "z", None, "a", "a"]), None) for i in range(3000)]
    made += [(5000, None, "a", None), (5001, "", "none", None)]
    mixed = mixing.mix_documents(spark.createDataFrame(made, DOCS)).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in mixed:
        sizes[r.doc.source] += r.size
        taken[r.doc.source] += r.size * len(r.positions)
        target[r.doc.source] = r.target
        assert len(r.positions) <= 2 and all(0 <= p < 1 for p in r.positions)
    assert target == pytest.approx(plain_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= 80 for s in sizes)
    # The first source is read early, the third kind of source late.
    mean = {s: sum(p for r in mixed if r.doc.source == s for p in r.positions)
            / sum(len(r.positions) for r in mixed if r.doc.source == s) for s in ("B", "b")}
    assert mean["B"] < 0.45 < 0.55 < mean["b"]


def test_mix_counts_the_words_before_each_document(spark, tmp_path):
    rng = random.Random(6)
    made = [(i, "w " * rng.choice([1, 2, 3, 400]), None, "a") for i in range(6000)]
    spark.createDataFrame(made, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.training_mixture(spark, str(tmp_path)).collect()
    assert len(got) == 6000
    firsts = [r.positions[0] for r in got if r.positions]
    assert [r.positions[0] if r.positions else 1 for r in got] == sorted(firsts) + [1] * (6000 - len(firsts))
    # With one source, a document's time follows from the words before it and the weights 7, 5 and 3.
    before = 0
    for r in got:
        share = (before + r.size / 2) / r.target
        time = share * 15 / 7 if share < 7 / 15 else 1 + (share - 7 / 15) * 3 if share < 12 / 15 else 2 + (share - 12 / 15) * 5
        assert r.positions[0] == pytest.approx(time / 3)
        before += r.size


def one_at_a_time(pieces, size):
    """Fill one sequence after the other from a list of pieces, by the same rule."""
    left, packed = sorted(pieces), []
    while left:
        taken, gap = [], size
        while fits := [p for p in left if p <= gap]:
            taken.append(fits[-1])
            left.remove(fits[-1])
            gap -= fits[-1]
        low = min(taken)
        sums = [(a + b, -a) for a, b in combinations(left, 2) if low < a + b <= low + gap]
        if gap and len(taken) > 1 and sums:
            total, a = max(sums)
            taken.remove(low)
            taken += [-a, total + a]
            left.remove(-a)
            left.remove(total + a)
            left = sorted([*left, low])
        packed.append(sum(taken))
    return packed


def test_counted_packing_matches_single_packing():
    rng = random.Random(2)
    for size, most in ((20, 20), (64, 40), (100, 60)):
        pieces = [rng.randint(1, most) for _ in range(400)]
        patterns = packing.best_two_fit(Counter(pieces), size)
        used = Counter()
        for pattern, times in patterns:
            assert sum(pattern) <= size
            for length in pattern:
                used[length] += times
        assert used == Counter(pieces)
        n = sum(times for _, times in patterns)
        assert n <= len(one_at_a_time(pieces, size)) + 1 and n <= -(-sum(pieces) // size) * 1.05 + 1


def test_pieces_fill_sequences_without_gaps(spark, tmp_path):
    made = [(i, "word " * (i * 37 % 2500), None, None) for i in range(150)] + [(None, None, None, None)]
    spark.createDataFrame(made, DOCS.replace("kept", "lang")).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.packed_documents(spark, str(tmp_path)).collect()
    sequences, docs = defaultdict(list), defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
        docs[r.doc_id].append((r.piece, r.start, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    for pieces in docs.values():
        at = 0
        for k, (piece, start, length) in enumerate(sorted(pieces)):
            assert (piece, start) == (k, at) and (length == 1024 or k == 0)
            at += length
    assert len(docs) == 151 and len(sequences) <= -(-sum(r.length for r in got) // 1024) + 2

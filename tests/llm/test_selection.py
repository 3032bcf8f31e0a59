"""Resampling, the audit of filters and full windows, against plain re-statements. All texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from pedalflow.llm import filter_audit, jobs, resampling, window_filling
from pedalflow.llm.tokens import TextEncoder, tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, rank string, n int"
LABELS = "doc_id long, quality int, toxic int, failed string"


def made_docs(seed=1, n=150):
    """Documents with odd ones among them: null and empty texts, missing and repeated ids, copies, capitals, symbols."""
    rng = random.Random(seed)
    letters = ["alpha", "Beta", "GAMMA", "délta", "e-f", "g9", "中文", "h#h", "zeta", "eta"]
    texts = [None, "", " \t\n", "A\u0000b C", "one", "\u0085 a b"]
    texts += [" ".join(rng.choices(letters[:rng.randint(1, 10)], k=rng.choice([5, 25, 210, 400]))) for _ in range(n)]
    texts += rng.choices(texts, k=n // 3) + ["many times"] * 40 + [" ".join(f"w{i}" for i in range(5000))]
    made = [(i, t, rng.choice(["en", "de", None, ""]), "s", "x", 1) for i, t in enumerate(texts)]
    return [*made, (None, "many times", "en", None, None, None), (None, None, None, None, None, None), made[9], made[9]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("selection"))
    spark.createDataFrame(made_docs(), DOCS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, i % 2, i % 3 % 2, "x") for i in range(0, 200, 2)] + [(4, 1, 1, "x"), (None, 1, 1, None), (6, None, None, None)]
    spark.createDataFrame(labels, LABELS).write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, "alpha beta alpha"), (2, None), (3, "zeta, Eta!")], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, folder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("job", [jobs.resampled_documents, jobs.filter_interactions, jobs.filled_windows])
def test_empty_tables_give_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_runs(text, longest):
    words = plain_words(text)
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_hashed_runs_of_words(longest):
    texts = [r[1] for r in made_docs(2, 40)]
    n_words, owner, bucket = resampling.features(pa.array(texts), longest, 997)
    assert n_words.tolist() == [len(plain_words(t)) for t in texts]
    for i, text in enumerate(texts):
        assert Counter(bucket[owner == i].tolist()) == Counter(zlib.crc32(run.encode()) % 997 for run in plain_runs(text, longest))


def plain_resampling(docs, targets, buckets=10_000):
    def hashed(text):
        return [zlib.crc32(w.encode()) % buckets for w in plain_words(text)]
    corpus, target = Counter(b for d in docs for b in hashed(d[1])), Counter(b for t in targets for b in hashed(t))
    s_all, t_all = sum(corpus.values()), sum(target.values())
    rows = []
    for doc_id, text, *_ in docs:
        found = hashed(text)
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * (s_all + buckets) / ((corpus[b] + 1) * (t_all + buckets))))
                     for b in found)
        name = "2024:" + ("" if doc_id is None else str(doc_id))
        h = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    return rows, able[:10 * len(able) // 100]


def test_resampling_matches_plain_rules(spark, folder):
    got = [tuple(r) for r in jobs.resampled_documents(spark, folder).collect()]
    rows, drawn = plain_resampling(made_docs(), ["alpha beta alpha", None, "zeta, Eta!"])
    assert Counter(r[:4] for r in got) == Counter(rows)
    assert [r[:4] for r in sorted((r for r in got if r[4]), key=lambda r: r[4])] == drawn
    assert sorted(r[4] for r in got if r[4]) == list(range(1, len(drawn) + 1))


def test_texts_like_the_target_are_drawn(spark):
    rng = random.Random(3)
    words = {kind: [f"{kind}{i}" for i in range(200)] for kind in "ab"}
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words["a" if i % 10 == 0 else "b"], k=60))) for i in range(1000)],
                                 "doc_id long, text string")
    targets = spark.createDataFrame([(" ".join(rng.choices(words["a"], k=60)),) for _ in range(50)], "text string")
    drawn = [r.doc_id for r in resampling.resample(docs, targets, longest=2).where("rank is not null").collect()]
    assert len(drawn) == 100 and all(i % 10 == 0 for i in drawn)


def plain_failures(docs):
    smallest = {}
    for doc_id, text, *_ in docs:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    found = []
    for doc_id, text, lang, *_ in docs:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        first = smallest.get(text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                  "E": first is not None and (doc_id is None or first < doc_id)}
        found.append((doc_id, lang or "", {name for name, bad in failed.items() if bad}))
    return found


def test_filters_in_every_order(spark, folder):
    labels = defaultdict(lambda: [0, 0])
    for r in spark.read.parquet(f"{folder}/labels.parquet").collect():
        if r.doc_id is not None:
            labels[r.doc_id] = [max(labels[r.doc_id][0], r.quality == 1), max(labels[r.doc_id][1], r.toxic == 1)]
    want, shares = {}, Counter()
    docs = plain_failures(made_docs())
    for part in {d[1] for d in docs}:
        mine = [d for d in docs if d[1] == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[2]]
                left = [d for d in left if name not in d[2]]
                shares[part, name] += len(removed)
                want[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in d[2] for d in mine) - len(removed), sum(d[2] == {name} for d in mine),
                    sum(labels[d[0]][0] for d in removed), sum(labels[d[0]][1] for d in removed)]
    got = jobs.filter_interactions(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        assert [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost] == want[r.part, r.filter_order, r.step]
        assert r.shapley == shares[r.part, r.filter_order[r.step - 1]]


def test_potential_is_the_defining_sum():
    rng = random.Random(5)
    worth = filter_audit.worths([rng.randint(0, 50) for _ in range(16)])
    for coalition, found in enumerate(filter_audit.potentials(worth, 4)):
        n = coalition.bit_count()
        assert found == 24 * sum(
            Fraction(math.factorial(s.bit_count() - 1) * math.factorial(n - s.bit_count()), math.factorial(n)) * worth[s]
            for s in range(1, 16) if s & coalition == s)


def test_repeats_match_the_histogram():
    counts = np.zeros(21)
    for a, b, c, n in ((10, 7, 3, 500), (12, 8, 0, 300), (9, 9, 2, 100)):
        for length in (a, b, c):
            counts[length] += n
    counts[0] = 0
    combinations = window_filling.combinations_of(np.flatnonzero(counts), 20)
    assert (combinations.sum(axis=1) == 20).all() and len({tuple(c) for c in combinations}) == len(combinations)
    found = window_filling.repeats(combinations, counts, 2000)
    used = np.bincount(combinations.ravel(), np.repeat(found, 3), 21)
    assert found.min() >= 0 and np.abs(used - counts)[1:].max() < 1


@pytest.mark.parametrize("lengths", [range(1, 21), [13], [20], [1], [7, 12]])
def test_planned_windows_use_every_piece_once(lengths):
    rng = random.Random(6)
    counts = Counter(rng.choices(list(lengths), k=3000))
    patterns, rest = window_filling.plan_windows(counts, 20)
    used = Counter(rest)
    for pattern, times in patterns:
        assert sum(pattern) == 20 and times > 0
        used.update({length: n * times for length, n in Counter(pattern).items()})
    assert used == counts


def test_windows_are_full_and_hold_all_ids(spark, folder):
    got = jobs.filled_windows(spark, folder).collect()
    docs = made_docs()
    ids = [i + b"\0\0\0\0" for i in TextEncoder(tokenizer_file("byte_bpe_50k.json")).encode([d[1] for d in docs])]
    windows = defaultdict(list)
    for r in got:
        windows[r.sequence_id].append((r.offset, r.length))
    for places in windows.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1] and length > 0
            ends.append(offset + length)
    total = sum(map(len, ids)) // 4
    assert len(windows) == -(-total // 1024) and sum(r.length for r in got) == total
    by_id = defaultdict(list)
    for (doc_id, *_), own in zip(docs, ids, strict=True):
        by_id[doc_id].append(own)
    for doc_id, texts in by_id.items():
        pieces = Counter((r.start, r.length, r.ids_crc32, r.doc_tokens) for r in got if r.doc_id == doc_id)
        for own in texts:  # rows with one id may have texts of different length
            at = 0
            while at < len(own) // 4:
                piece = next(p for p in pieces if p[0] == at and p[3] == len(own) // 4
                             and p[2] == zlib.crc32(own[4 * at:4 * (at + p[1])]))
                pieces -= Counter([piece])
                at += piece[1]
        assert not pieces

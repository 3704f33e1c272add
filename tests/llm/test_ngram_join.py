"""Groups of similar documents against a comparison of all pairs."""

import random

from hypothesis import given, settings, strategies as st

import numpy as np

from tagstream.llm.ngram_join import group_similar
from tagstream.llm.partition_signatures import signatures

SPACE = " \t\n\v\f\r"


def _shingles(text, width):
    words = [""]
    for c in text or "":
        if c in SPACE:
            words.append("")
        else:
            words[-1] += c.lower() if c.isascii() else c
    words = [w for w in words if w]
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1)))


def _by_all_pairs(texts, width, threshold):
    sets = {i: _shingles(t, width) for i, t in texts}
    label = {i: i for i in sets}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for i in sets:
        for j in sets:
            if i < j and sets[i] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]) - 1e-9:
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return {i: (len(s), root(i)) for i, s in sets.items()}


def _texts():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6)))
    passage = " ".join(word() for _ in range(40))
    texts = ["", None, " \t\n", "one", "One", "two words", "Two words", "two\vWORDS", "a " * 3000]
    for size in (5, 12, 30, 80, 200, 900):
        for _ in range(4):
            base = [word() for _ in range(size)]
            texts.append(" ".join(base))
            for edits in (0, 1, 1, 2, 4, 8):
                copy = list(base)
                for _ in range(edits * size // 100 + (edits > 0)):
                    copy[rng.randrange(size)] = word()
                texts.append("  ".join(copy).upper() if edits == 2 else " ".join(copy))
    texts += [f"{passage} {' '.join(word() for _ in range(rng.randint(3, 60)))}" for _ in range(60)]
    return list(enumerate(texts, 10))


def test_groups_equal_those_of_all_pairs(spark):
    texts = _texts()
    # The extra columns bear the names of columns that the join makes itself.
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts],
                                 "doc_id long, text string, node int, size string").repartition(5)
    for width, threshold in ((4, 0.85), (5, 0.8)):
        rows = group_similar(spark, docs, width, threshold).collect()
        assert {r.id: (r.size, r.group) for r in rows} == _by_all_pairs(texts, width, threshold)
        assert len(rows) == len(texts)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert group_similar(spark, docs).collect() == []


@settings(max_examples=150, deadline=None)
@given(st.integers(1, 1500), st.randoms(use_true_random=False), st.sampled_from([0.7, 0.8, 0.85, 0.95]))
def test_similar_sets_share_the_needed_signatures(size, rng, threshold):
    a = {rng.getrandbits(64) for _ in range(size)}
    b = set(a)
    while True:
        smaller = set(b)
        if rng.random() < 0.5:
            smaller.discard(rng.choice(sorted(smaller)))
        else:
            smaller.add(rng.getrandbits(64))
        if len(smaller & a) < threshold * len(smaller | a):
            break
        b = smaller
        if len(b) > 3 * size + 5:
            break
    features = np.array([*sorted(a), *sorted(b)], np.uint64)
    found, owner, step, needed = signatures(features, np.array([0, len(a), len(a) + len(b)]), threshold)
    common = set(found[owner == 0]) & set(found[owner == 1])
    assert common
    for i in (0, 1):
        for s in (0, 1):
            mine = (owner == i) & (step == s)
            shared = len(common & set(found[mine]))
            if shared:
                assert shared >= needed[mine].min()

"""Customer segments keep both promises: ids lie nearest to their own centre, and
the segments explain part of the spread."""

from collections import defaultdict

from tagstream.operators import clustering
from tagstream.plans import segments as sg


def distances(profiles, segments):
    """Per id: (squared distance to its own segment's mean, to the nearest mean, to the overall mean)."""
    def mean(ids):
        total = defaultdict(float)
        for i in ids:
            for f, w in profiles[i].items():
                total[f] += w / len(ids)
        return total

    def apart(p, c):
        return sum((p.get(f, 0.0) - c.get(f, 0.0)) ** 2 for f in p.keys() | c.keys())

    centres = {s: mean([i for i in profiles if segments[i] == s]) for s in set(segments.values())}
    overall = mean(list(profiles))
    return {i: (apart(p, centres[segments[i]]), min(apart(p, c) for c in centres.values()), apart(p, overall))
            for i, p in profiles.items()}


def test_bounds_on_the_session_log(spark, sf_small):
    profiles = defaultdict(dict)
    counts = sg.customer_tag_counts(spark, sf_small)
    for r in clustering.unit_profiles(counts, "customerId", "tag", "lookups").collect():
        profiles[r.id][r.feature] = r.weight
    found, centres = sg.interest_segments(spark, sf_small)
    segments = {r.id: r.segment for r in found.collect()}
    assert set(segments) == set(profiles) and set(segments.values()) <= set(range(sg.SEGMENTS))
    d = distances(profiles, segments).values()
    assert sum(own <= best + 1e-9 for own, best, _ in d) >= 0.98 * len(d)
    assert sum(own for own, _, _ in d) <= 0.9 * sum(overall for _, _, overall in d)
    assert {r.segment for r in centres.collect()} == set(segments.values())


def test_separate_interests_become_separate_segments(spark):
    counts = spark.createDataFrame(
        [(f"{group}{i}", tag, n) for group, tags in {"a": ("x", "y"), "b": ("z", ""), "c": ("w", "v")}.items()
         for i in range(5) for tag, n in zip(tags, (3 + i, 1))], "who string, what string, n long")
    found, _ = clustering.segment_profiles(spark, clustering.unit_profiles(counts, "who", "what", "n"), 3)
    by_group = defaultdict(set)
    for r in found.collect():
        by_group[r.id[0]].add(r.segment)
    assert sorted(map(len, by_group.values())) == [1, 1, 1] and len(set.union(*by_group.values())) == 3


def test_no_profiles_no_segments(spark):
    nothing = spark.createDataFrame([], "id string, feature string, weight double")
    found, centres = clustering.segment_profiles(spark, nothing, 8)
    assert found.collect() == [] and centres.collect() == []

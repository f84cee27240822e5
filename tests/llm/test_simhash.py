"""SimHash groups equal those of a brute-force comparison of all pairs."""

import random

import pytest
import xxhash

from railfit.llm.simhash import fingerprint, link_fingerprints, near_duplicate_groups
from railfit.operators.components import connected_components


def plain_fingerprint(text):
    w = (text or "").encode().lower().split()
    shingles = [b" ".join(w[i:i + 3]) for i in range(max(len(w) - 2, 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, distance):
    """Smallest reachable index by repeated relabelling over all close pairs."""
    label = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for i in values:
            best = min(label[j] for j in values if (values[i] ^ values[j]).bit_count() <= distance)
            changed |= best < label[i]
            label[i] = min(label[i], best)
    return label


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choice("abcdefghij") * rng.randrange(1, 4) for _ in range(300)) for _ in range(6)]
    texts = [None, "", " \n\t", "one", "ONE", "two words", "\x1cé É", *base]
    for b in base * 8:
        w = b.split()
        w[rng.randrange(300)] = "changed"
        texts.append("\n".join(w))
    docs = spark.createDataFrame([(i + 10, t, 0) for i, t in enumerate(texts)] + [(10, None, 1)],
                                 "doc_id long, text string, fingerprint int")
    values = {i + 10: plain_fingerprint(t) for i, t in enumerate(texts)}
    expected = groups(values, 2)
    got = near_duplicate_groups(docs).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        assert r.fingerprint % 2**64 == values[r.doc_id] == fingerprint(texts[r.doc_id - 10])
        assert r.component_id == expected[r.doc_id]
    assert len(set(expected.values())) < len(set(values.values()))


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_in_small_and_crowded_buckets(spark, distance):
    rng = random.Random(distance)
    centre = rng.getrandbits(64)
    values = {centre ^ sum(1 << b for b in rng.sample(range(22), rng.randrange(5))) for _ in range(500)}
    values |= {rng.getrandbits(64) for _ in range(50)}
    for v in list(values)[:60]:
        values.add(v ^ sum(1 << b for b in rng.sample(range(64), distance)))
    values = dict(enumerate(sorted(values)))
    rows = [(i, v - 2**64 if v >> 63 else v) for i, v in values.items()]
    edges = link_fingerprints(spark.createDataFrame(rows, "id long, fingerprint long"), distance)
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert {i: found.get(i, i) for i in values} == groups(values, distance)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0

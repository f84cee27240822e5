"""Lists ranked by contraction equal lists that are walked."""

import random

import pytest

from railfit.operators.chains import rank_chains


def _walked(links):
    """code -> (least of its list, steps to the end), a ring opened before its least element."""
    after, out = dict(links), {}
    heads = set(after) - set(after.values())
    for start in sorted(heads) + sorted(after):
        walk = []
        while start is not None and start not in out and start not in walk:
            walk.append(start)
            start = after[start]
        out.update({c: (min(walk), len(walk) - 1 - i) for i, c in enumerate(walk)})
    return out


@pytest.mark.parametrize("at_once", [0, 10, 1000])
def test_equals_walking(spark, at_once):
    rng = random.Random(3)
    codes = rng.sample(range(1000), 100)
    links, at = [], 0
    for size, ring in [(1, False), (1, True), (2, False), (2, True), (3, True), (4, True), (40, False), (30, True), (9, False)]:
        part, at = codes[at:at + size], at + size
        links += list(zip(part, part[1:] + [part[0] if ring else None]))
    got = rank_chains(spark.createDataFrame(links, "code long, succ long"), at_once).collect()
    assert {r.code: (r.least, r.dist) for r in got} == _walked(links) and len(got) == len(links)
    assert len({(r.chain, r.least) for r in got}) == len({r.chain for r in got}) == 9


def test_no_elements(spark):
    assert rank_chains(spark.createDataFrame([], "code long, succ long")).count() == 0

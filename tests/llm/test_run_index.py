"""Matching statistics from the run-length index equal a direct comparison."""

import random

from railfit.llm.run_index import matching_statistics


def direct(texts):
    out = []
    for i, t in enumerate(texts):
        for a in range(len(t)):
            best = 0
            for j, u in enumerate(texts):
                for b in range(len(u)):
                    n = 0
                    while (i, a) != (j, b) and a + n < len(t) and b + n < len(u) and t[a + n] == u[b + n]:
                        n += 1
                    best = max(best, n)
            out.append(best)
        out.append(0)
    return out


def test_matching_statistics():
    rng = random.Random(6)
    cases = [[b"a"], [b""], [b"", b""], [b"a", b"a"], [b"aaaaaaaaaaaaaa"], [b"abababab", b"babab"], [b"\0\0\0", b"\0"]]
    for _ in range(150):
        base = bytes(rng.choice(b"ab\xff\0") for _ in range(30))
        cases.append([base[rng.randrange(20):][:rng.randrange(30)] + bytes(rng.choice(b"ab") for _ in range(rng.randrange(6)))
                      for _ in range(rng.randrange(1, 6))])
    for texts in cases:
        assert matching_statistics(texts).tolist() == direct(texts), texts

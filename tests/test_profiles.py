"""Profile parsing and containment against a brute-force width test."""

import os

from pyspark.sql import functions as F

from railfit.operators import profiles as prof
from railfit.sources.tables import read_table


def _width_at(ring, y):
    """Largest x of the outline's boundary at height y (brute force)."""
    best = None
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        lo, hi = min(y1, y2), max(y1, y2)
        if lo <= y <= hi:
            if y1 == y2:
                x = max(x1, x2)
            else:
                x = x1 + (x2 - x1) * (y - y1) / (y2 - y1)
            best = x if best is None else max(best, x)
    return best


def _covers(track, train, eps=1e-6):
    ty = [p[1] for p in train]
    ky = [p[1] for p in track]
    if min(ty) < min(ky) or max(ty) > max(ky):
        return False
    heights = sorted(set(ty) | {y for y in ky if min(ty) <= y <= max(ty)})
    probes = set(heights)
    for a, b in zip(heights, heights[1:]):
        probes.update({(a + b) / 2, a + eps, b - eps})
    for y in probes:
        if y < min(ty) or y > max(ty):
            continue
        wt, wk = _width_at(train, y), _width_at(track, y)
        if wt is not None and (wk is None or wt > wk + 1e-9):
            return False
    return True


def test_rings_flag_open_and_descending(spark, data_dir):
    rings = prof.profile_rings(read_table(spark, os.path.join(data_dir, "sf0.01"), "gauge_shapes"))
    bad = {(r.gauge_name, r.catalogue): r.reason for r in rings.filter("not valid").collect()}
    assert bad, "the catalogue has invalid outlines"
    assert set(bad.values()) <= {"parse", "open", "shape", "descends"}


def test_ring_reasons_on_made_up_outlines(spark):
    rows = [("ok", "upper", "POLYGON((0 0, 10 0, 10 5, 4 8, 0 8, 0 0))"),
            ("open", "upper", "POLYGON ((0 0, 10 0, 10 5, 0 8))"),
            ("down", "upper", "POLYGON ((0 0, 10 0, 10 5, 8 3, 0 8, 0 0))"),
            ("junk", "upper", "POLYGON ((0 0, ten 0, 0 0))"),
            ("point", "upper", "POLYGON ((0 0))"),
            ("flat", "upper", "POLYGON ((0 0, 10 0, 0 0))"),
            ("left", "upper", "POLYGON ((0 0, 10 0, -1 5, 0 8, 0 0))"),
            ("off", "upper", "POLYGON ((1 0, 10 0, 10 5, 1 8, 1 0))"),
            ("twice", "upper", "POLYGON ((0 0, 10 0, 0 3, 0 5, 10 6, 0 8, 0 0))"),
            ("level", "upper", "POLYGON ((0 0, 10 0, 10 5, 0 0, 0 8, 0 0))"),
            ("turned", "upper", "POLYGON ((10 5, 4 8, 0 8, 0 4, 0 0, 10 0, 10 5))"),
            ("back", "upper", "POLYGON ((0 8, 4 8, 10 5, 10 5, 10 0, 0 0, 0 8))"),
            ("down back", "upper", "POLYGON ((0 8, 8 3, 10 5, 10 0, 0 0, 0 8))")]
    df = spark.createDataFrame(rows, "gauge_name string, catalogue string, wkt string")
    got = {r.gauge_name: (r.valid, r.reason) for r in prof.profile_rings(df).collect()}
    assert got == {"ok": (True, None), "open": (False, "open"),
                   "down": (False, "descends"), "junk": (False, "parse"), "point": (False, "shape"),
                   "flat": (False, "shape"), "left": (False, "shape"), "off": (False, "shape"),
                   "twice": (False, "shape"), "level": (False, "shape"), "turned": (True, None),
                   "back": (True, None), "down back": (False, "descends")}


def test_start_and_direction_of_outlines_change_nothing(spark, data_dir):
    shapes = read_table(spark, os.path.join(data_dir, "sf0.01"), "gauge_shapes")

    def turned(row, by, back):
        ring = [(p.x, p.y) for p in row.ring[:-1]]
        by %= len(ring)
        ring = (ring[by:] + ring[:by])[::-1 if back else 1]
        return row.gauge_name, row.catalogue, f"POLYGON (({', '.join(f'{x} {y}' for x, y in [*ring, ring[0]])}))"

    rows = [turned(r, i + 1, i % 2) for i, r in enumerate(prof.profile_rings(shapes).filter("valid").collect())]
    other = spark.createDataFrame(rows, "gauge_name string, catalogue string, wkt string")
    assert prof.profile_rings(other).filter("valid").count() == len(rows)
    plain, moved = prof.valid_profiles(shapes), prof.valid_profiles(other)
    assert set(prof.profile_fits(moved).collect()) == set(prof.profile_fits(plain).collect())
    assert prof.profile_areas(moved).collect() == prof.profile_areas(plain).collect()


def test_fits_match_brute_force(spark, data_dir):
    shapes = read_table(spark, os.path.join(data_dir, "sf0.01"), "gauge_shapes")
    for catalogue in ("upper", "full"):
        profiles = prof.valid_profiles(shapes, catalogue)
        rings = {r.gauge_name: [(p.x, p.y) for p in r.ring] for r in profiles.collect()}
        fits = {(r.our_train, r.the_track) for r in prof.profile_fits(profiles).collect()}
        expected = {(t, k) for t in rings for k in rings if _covers(rings[k], rings[t])}
        assert fits == expected
        # laws: reflexive, transitive, area never larger
        assert all((n, n) in fits for n in rings)
        for a, b in fits:
            for c, d in fits:
                if b == c:
                    assert (a, d) in fits
        areas = {r.gauge_name: r.area for r in prof.profile_areas(profiles).collect()}
        assert all(areas[a] <= areas[b] + 1e-6 for a, b in fits)


def test_touching_and_slightly_wider(spark):
    rows = [("base", "POLYGON((0 0, 100 0, 100 50, 40 80, 0 80, 0 0))"),
            ("same", "POLYGON((0 0, 100 0, 100 50, 40 80, 0 80, 0 0))"),
            ("wider", "POLYGON((0 0, 100.5 0, 100.5 50, 40 80, 0 80, 0 0))")]
    df = spark.createDataFrame([(n, "upper", w) for n, w in rows],
                               "gauge_name string, catalogue string, wkt string")
    fits = {(r.our_train, r.the_track) for r in
            prof.profile_fits(prof.valid_profiles(df)).collect()}
    assert ("same", "base") in fits and ("base", "same") in fits
    assert ("wider", "base") not in fits and ("base", "wider") in fits


def test_best_train_per_track_rules(spark):
    fits = spark.createDataFrame(
        [("GA", "T1"), ("GB", "T1"), ("X", "T2"), ("A", "T2"), ("GA", "GA"), ("GB", "GB"),
         ("GA", "GB")], "our_train string, the_track string")
    univ = prof.universality(fits, ["GA", "GB"])
    best = {r.the_track: (r.our_train, r.universality)
            for r in prof.best_train_per_track(fits, univ).collect()}
    assert best["T1"] == ("GB", 2)  # GB fits 2 profiles, GA 3: GB is bigger
    assert best["T2"] == ("A", None)  # no candidate: smallest name, NULL universality
    assert F is not None

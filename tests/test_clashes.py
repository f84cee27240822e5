"""How far profiles exceed each other, against values worked out by hand."""

from railfit.operators.clashes import profile_clashes
from railfit.operators.profiles import profile_fits, valid_profiles

# A box; a box that is wider from height 500 on; one with a spike at 600; one far above.
SHAPES = {"box": "0 0, 100 0, 100 1000, 0 1000", "top": "0 0, 90 0, 90 500, 130 500, 130 900, 0 900",
          "slope": "0 0, 80 0, 120 1000, 0 1000", "spike": "0 100, 50 100, 50 600, 140 600, 50 600, 50 700, 0 700",
          "high": "0 2000, 10 2000, 10 2100, 0 2100"}


def test_clashes(spark):
    rows = [(name, "upper", f"POLYGON (({ring}, {ring.split(',')[0]}))") for name, ring in SHAPES.items()]
    profiles = valid_profiles(spark.createDataFrame(rows, "gauge_name string, catalogue string, wkt string"))
    fits = profile_fits(profiles)
    got = {(r.our_train, r.the_track): tuple(r[2:]) for r in profile_clashes(profiles, fits).collect()}
    fitting = {tuple(r) for r in fits.collect()}
    assert set(got) == {(a, b) for a in SHAPES for b in SHAPES if a != b} - fitting
    assert got["top", "box"] == (30.0, 500.0, 0.0, 0.0)
    assert got["box", "top"] == (10.0, 0.0, 100.0, 0.0)
    assert got["slope", "box"] == (20.0, 1000.0, 0.0, 0.0)
    assert got["box", "slope"] == (20.0, 0.0, 0.0, 0.0)
    assert got["spike", "box"] == (40.0, 600.0, 0.0, 0.0)
    assert got["high", "box"] == (0.0, None, 1100.0, 0.0)
    assert got["box", "high"] == (0.0, None, 0.0, 2000.0)
    assert all(max(over, high, low) > 0 for over, _, high, low in got.values())

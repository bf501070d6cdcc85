"""The point-in-interval listing match against a brute-force choice, on overlapping listings."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tradeflow.operators.listings import effective_intervals, match_listing

T0 = dt.datetime(2024, 1, 1)


def us(minutes):
    return int((T0 + dt.timedelta(minutes=minutes) - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)


listing = st.tuples(st.integers(0, 60), st.one_of(st.none(), st.integers(1, 40)), st.sampled_from(["X", "Y"]))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(listing, min_size=1, max_size=6), st.lists(st.tuples(st.integers(-5, 110), st.sampled_from(["X", "Y"])),
                                                           min_size=1, max_size=25))
def test_match_equals_brute_force(spark, listings, events):
    # Made-up listings for the test: (start minute, length or open, symbol); they may overlap.
    rows = []
    for i, (start, length, sym) in enumerate(listings):
        end = None if length is None else T0 + dt.timedelta(minutes=start + length)
        rows.append((100 + (i * 7) % 5, "ex", sym, T0 + dt.timedelta(minutes=start), end))
    lst = spark.createDataFrame(rows, "instrument_id long, exchange string, symbol string, listed_at timestamp, "
                                      "delisted_at timestamp")
    ev = spark.createDataFrame([(i, "ex", s, us(m)) for i, (m, s) in enumerate(events)],
                               "eid long, exchange string, symbol string, timestamp long")
    got = {r.eid: r.listing_instrument_id for r in
           match_listing(ev, effective_intervals(lst), "timestamp", listing_columns=["instrument_id"]).collect()}
    for i, (m, s) in enumerate(events):
        t = T0 + dt.timedelta(minutes=m)
        cands = [r for r in rows if r[2] == s and r[3] <= t and (r[4] is None or r[4] > t)]
        if not cands:
            assert i not in got
            continue
        best = sorted(cands, key=lambda r: (-r[3].timestamp(), r[0]))[0]
        assert got[i] == best[0]

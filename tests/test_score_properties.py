"""Random statement values: the score and its zone agree with the formula
written out in Python, including zeros, NULLs, NaNs and boundary values."""

import math
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fundlake.contracts import BALANCE, EQUITY_SCHEMA, INCOME
from fundlake.operators import scoring

AT = datetime(2023, 9, 30)
RUN = datetime(2023, 12, 1, 8)

number = st.one_of(
    st.none(), st.just(float("nan")), st.just(0.0), st.just(-0.0),
    st.sampled_from([1.0, 50.0, 100.0, 180.0, 300.0]), st.floats(-1e4, 1e4, allow_nan=False),
)
company = st.tuples(*[number] * 6, st.one_of(st.none(), st.integers(-10**6, 10**9)))


def ratio(n, d):
    if n is None or d is None or math.isnan(n) or math.isnan(d) or d == 0:
        return None
    return n / d


def expected(wc, re, ta, cl, ebit, rev, mcap):
    parts = [ratio(wc, ta), ratio(re, ta), ratio(ebit, ta), ratio(None if mcap is None else float(mcap), cl),
             ratio(rev, ta)]
    if any(p is None for p in parts):
        return None, None
    a, b, c, d, e = parts
    z = 1.2 * a + 1.4 * b + 3.3 * c + 0.6 * d + 1.0 * e
    zone = "In Distress" if z <= 1.8 else "Gray Zone" if z <= 3.0 else "Safe Zone" if z > 3.0 else None
    return z, zone


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(companies=st.lists(company, min_size=1, max_size=12))
def test_score_matches_formula(spark, companies):
    bal, inc, eq = [], [], []
    for i, (wc, re, ta, cl, ebit, rev, mcap) in enumerate(companies):
        sym = f"S{i}"
        b = dict.fromkeys(BALANCE.columns, 0.0)
        b.update(working_capital=wc, retained_earnings=re, total_assets=ta, current_liabilities=cl)
        bal.append((sym, AT, *[b[c] for c in BALANCE.columns]))
        m = dict.fromkeys(INCOME.columns, 0.0)
        m.update(ebit=ebit, total_revenue=rev)
        inc.append((sym, AT, *[m[c] for c in INCOME.columns]))
        e = dict.fromkeys([f.name for f in EQUITY_SCHEMA.fields])
        e.update(symbol=sym, last_updated=RUN, marketcap=mcap, shortname=sym)
        eq.append(tuple(e[f.name] for f in EQUITY_SCHEMA.fields))
    frames = (
        spark.createDataFrame(bal, BALANCE.schema),
        spark.createDataFrame(inc, INCOME.schema),
        spark.createDataFrame(eq, EQUITY_SCHEMA),
    )
    got = {r.symbol: (r.alt_z, r.altz_rank) for r in scoring.altman_z(*frames, positive_only=False).collect()}
    assert len(got) == len(companies)
    for i, values in enumerate(companies):
        z, zone = expected(*values)
        gz, gzone = got[f"S{i}"]
        assert gzone == zone
        assert (gz is None and z is None) or math.isclose(gz, z, rel_tol=1e-12, abs_tol=1e-12)
    positive = {r.symbol for r in scoring.altman_z(*frames).collect()}
    assert positive == {f"S{i}" for i, v in enumerate(companies) if (expected(*v)[0] or 0) > 0}

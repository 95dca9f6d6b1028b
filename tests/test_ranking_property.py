"""The flagship ranking against a plain-Python model of its rules, on random
made-up logs with loosely typed fields, repeats and non-object messages."""

import json
import math
import re
import tempfile
from pathlib import Path

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickrank.plans import flagship
from tests import tables as tb

WINDOWS = [tb.T, tb.T + 300_000, tb.T + 600_000]
_INT_TEXT = re.compile(r"\s*[+-]?[0-9]+\s*")


def _loose(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return math.trunc(v)
    if isinstance(v, str) and _INT_TEXT.fullmatch(v):
        return int(v)
    return None


def model(messages, orders, k=10):
    rows = []
    for pos, m in enumerate(messages):
        if not isinstance(m, dict):
            continue
        end = _loose(m.get("window_end_ms"))
        rows.append((pos, _loose(m.get("product_id")), _loose(m.get("window_start_ms")),
                     0 if end is None else end, _loose(m.get("click_count"))))
    if not rows:
        return []
    top_end = max(r[3] for r in rows)
    newest = [r for r in rows if r[3] == top_end]
    label = newest[0][2]
    last, first = {}, {}
    for pos, p, _, _, c in newest:
        if p is None or c is None:
            continue
        last[p] = c
        first.setdefault(p, pos)
    totals = {}
    for p, q, _ in orders:
        if p is not None and q is not None:
            totals[p] = totals.get(p, 0) + q
    ranked = sorted(((0.7 * c + 0.3 * totals.get(p, 0), first[p], p, c)
                     for p, c in last.items()), key=lambda t: (-t[0], t[1]))[:k]

    def iso(ms):
        return None if not ms else tb.instant(ms).strftime("%Y-%m-%dT%H:%M:%S+00:00")

    return [(p, c, totals.get(p, 0), s, iso(label), iso(top_end)) for s, _, p, c in ranked]


field = st.one_of(st.integers(1, 6), st.sampled_from(["2", " 3 ", "x", "4.5"]),
                  st.floats(0, 9, allow_nan=False).map(lambda f: round(f, 1)),
                  st.none(), st.booleans())
message = st.one_of(
    st.fixed_dictionaries({"product_id": field, "window_start_ms": st.sampled_from(WINDOWS),
                           "window_end_ms": st.sampled_from(WINDOWS).map(lambda w: w + 300_000),
                           "click_count": field}),
    st.fixed_dictionaries({"product_id": field, "click_count": field}),
    st.sampled_from([[1, 2], 42, "text"]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(messages=st.lists(message, max_size=14),
       orders=st.lists(st.tuples(st.one_of(st.integers(1, 6), st.none()),
                                 st.one_of(st.integers(-2, 9), st.none()),
                                 st.just(2.5)), max_size=6))
def test_ranking_matches_model(spark, messages, orders):
    folder = Path(tempfile.mkdtemp(prefix="ranking-"))
    tb.log(folder, [json.dumps(m) for m in messages])
    tb.orders(folder, orders)
    got = [tuple(r) for r in flagship.top_products(spark, str(folder)).collect()]
    want = model(messages, orders)
    assert [(g[0], g[1], g[2], g[4], g[5], g[6]) for g in got] == \
        [(w[0], w[1], w[2], w[3], w[4], w[5]) for w in want]

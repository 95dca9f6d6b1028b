"""Lenient number reading against a plain-Python model, on random made-up
field values: integers of any size, decimals, numeric and other strings,
booleans, null, nested values and absent fields."""

import json
import math
import re
import tempfile
from pathlib import Path

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickrank.sources import messages
from clickrank.sources.tables import read_click_messages, read_window_count_log
from tests import tables as tb

LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1
_INT_TEXT = re.compile(r"[ ]*[+-]?[0-9]+[ ]*")
_MISSING = object()


def _in_range(v):
    return v if LONG_MIN <= v <= LONG_MAX else None


def loose(v):
    """JSON integer, decimal truncated toward zero, or quoted integer."""
    if v is _MISSING or v is None or isinstance(v, (bool, list, dict)):
        return None
    if isinstance(v, int):
        return _in_range(v)
    if isinstance(v, float):
        return _in_range(math.trunc(v))
    return _in_range(int(v)) if _INT_TEXT.fullmatch(v) else None


def strict(v):
    """JSON integer or quoted integer only."""
    if isinstance(v, float):
        return None
    return loose(v)


value = st.one_of(
    st.integers(min_value=-(2 ** 70), max_value=2 ** 70),
    st.floats(min_value=-1e12, max_value=1e12, allow_nan=False).map(lambda f: round(f, 3)),
    st.from_regex(r"[ ]?[+-]?[0-9]{1,20}[ ]?", fullmatch=True),
    st.sampled_from(["", "x", "2.5", "1e3", "-", " "]),
    st.booleans(), st.none(), st.just([1]), st.just({"a": 1}), st.just(_MISSING))


@settings(max_examples=8, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(value, min_size=1, max_size=25))
def test_number_reading_matches_model(spark, values):
    folder = Path(tempfile.mkdtemp(prefix="coercion-"))
    texts = []
    for v in values:
        message = {"window_end_ms": 300000} if v is _MISSING else {
            "product_id": v, "click_count": v, "window_end_ms": 300000}
        texts.append(json.dumps(message))
    tb.log(folder, texts)
    tb.log(folder, texts, name="click_messages")
    aggs = {r.offset: (r.product_id, r.click_count) for r in messages.decode_aggregates(
        read_window_count_log(spark, str(folder))).collect()}
    clicks = {r.offset: r.product_id for r in messages.decode_clicks(
        read_click_messages(spark, str(folder))).collect()}
    for i, v in enumerate(values):
        assert aggs[i] == (loose(v), loose(v)), (v, aggs[i])
        assert clicks[i] == strict(v), (v, clicks[i])

"""Amount parsing against a plain-Python statement of the rule, on generated text."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from spendlens.functions.amounts import AMOUNT_CAP, dashboard_amount, is_unparseable, parse_amount

NUMBER = re.compile(r"[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)")
INFINITY = re.compile(r"[+-]?(inf|infinity)", re.IGNORECASE)


def expected(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if NUMBER.fullmatch(t) and t.isascii():
        return float(t)
    if INFINITY.fullmatch(t):
        return -math.inf if t.startswith("-") else math.inf
    return None


pieces = st.sampled_from(["", " ", "\t", "+", "-", ".", "e", "E", "1", "0", "9", "12", "inf", "INF", "infinity",
                          "nan", "NaN", "d", "f", "$", ",", "(", ")", "x", "0x1p3", "1e400", "N/A"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=6).map("".join))


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_parse_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(parse_amount("s").alias("p"), dashboard_amount("s").alias("d"), is_unparseable("s").alias("u")).collect()
    for v, row in zip(values, got):
        want = expected(v)
        if want is None:
            assert row["p"] is None, v
            assert row["d"] == 0.0, v
        else:
            assert row["p"] == want or (math.isinf(want) and row["p"] == want), v
            assert row["d"] == min(want, AMOUNT_CAP) if want <= AMOUNT_CAP else row["d"] == AMOUNT_CAP
        present = v is not None and v.strip(" \t\n\r\f\v") != ""
        assert row["u"] == (present and want is None), v

"""The strict number rule against plain Python, on generated text."""

import math
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from nutriseg.functions.numbers import is_number, parse_float, parse_long

WS = " \t\n\x0b\f\r"
NUMBER = re.compile(
    r"[ \t\n\x0b\f\r]*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\x0b\f\r]*"
)
INTEGER = re.compile(r"[ \t\n\x0b\f\r]*[+-]?[0-9]+[ \t\n\x0b\f\r]*")

pieces = st.sampled_from(
    ["", " ", "\t", "+", "-", "0", "7", "12", ".", "5", "e", "E", "e-", "3", "nan", "NaN", "inf",
     "Infinity", "x", ",", "1,5", "f", "0x1", "1e40", "-0"]
)
texts = st.lists(pieces, min_size=0, max_size=6).map("".join)


@settings(max_examples=60, deadline=None)
@given(values=st.lists(texts, min_size=1, max_size=60))
def test_number_rule_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select("s", is_number("s").alias("ok"), parse_float("s").alias("f"), parse_long("s").alias("l")).collect()
    for r in got:
        ok = bool(NUMBER.fullmatch(r.s))
        assert r.ok == ok, r.s
        if ok:
            want = float(np.float32(float(r.s.strip(WS))))
            assert (math.isnan(want) and math.isnan(r.f)) or r.f == want, r.s
        else:
            assert r.f is None, r.s
        if INTEGER.fullmatch(r.s) and abs(int(r.s.strip(WS))) < 2**63:
            assert r.l == int(r.s.strip(WS)), r.s
        elif not INTEGER.fullmatch(r.s):
            assert r.l is None, r.s


def test_other_line_ends_after_a_number_are_not_white_space(spark):
    texts = ["1.5\u0085", "1.5\u2028", "7\u0085", "1.5\n", "1.5\r\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [(r.ok, r.v) for r in rows.select(is_number("s").alias("ok"), parse_float("s").alias("v")).collect()]
    assert got == [(False, None)] * 3 + [(True, 1.5)] * 2

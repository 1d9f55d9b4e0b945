"""Parsing rules against plain-Python statements of the same rules, on generated text."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retailflow.functions import parsing

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
# Characters that make up numbers, junk and padding in landed measure text.
NUMBER_ALPHABET = "0123456789+-.eE ,$dfinaNIf\t"
SPACES = "".join(parsing.WHITE_SPACE)


def expected_decimal(text):
    if text is None or not DECIMAL.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def expected_strip(text):
    return None if text is None else text.strip(SPACES)


decimal_texts = st.from_regex(r"[+-]?[0-9]{1,3}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,3})?", fullmatch=True)
number_texts = st.lists(
    st.one_of(st.none(), st.text(alphabet=NUMBER_ALPHABET, max_size=12), decimal_texts), min_size=1, max_size=60
)
padded_texts = st.lists(
    st.one_of(
        st.none(),
        st.builds(lambda a, b, c: a + b + c, st.text(alphabet=SPACES, max_size=3), st.text(max_size=8), st.text(alphabet=SPACES, max_size=3)),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=number_texts)
def test_decimal_guard_matches_the_rule(spark, values):
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "s string").select(parsing.parse_decimal("s")).collect()]
    for text, value in zip(values, got):
        want = expected_decimal(text)
        assert (value is None and want is None) or value == want, text


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=padded_texts)
def test_strip_matches_the_rule(spark, values):
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "s string").select(parsing.strip_whitespace("s")).collect()]
    assert got == [expected_strip(v) for v in values]

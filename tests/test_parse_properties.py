"""The Spark line parser agrees with Python's string rules on random lines.

Lines are made up for the test from an alphabet rich in edge cases: every
Unicode whitespace that Python's str.split() knows, look-alikes that are not
whitespace (zero-width space, byte-order mark), letters and tag parts.
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from termsim.operators.corpus import parse_documents

ALPHABET = (
    " \t\r\n\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2005\u200a"
    "\u2028\u2029\u202f\u205f\u3000\u200b\ufeffab_g\xe9,.()+-"
)


def python_parse(value: str):
    """The line format in plain Python: id by str.split(), terms by ' '."""
    words = value.split()
    if not words:
        return "", []
    return words[0], value.split(" ")[1:]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=200, max_size=200))
def test_parser_matches_python_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    got = {r.i: (r.doc_id, list(r.terms)) for r in parse_documents(df).collect()}
    for i, v in enumerate(values):
        assert got[i] == python_parse(v), repr(v)

"""Number parsing of feed cells against the plain-Python reading of the same rules."""

from hypothesis import given, settings
from hypothesis import strategies as st

from bobbin.functions.numbers import clean_amount, clean_count
from tests.catalog_model import amount, count

# Generated dirty cells, made up for the test.
CELL = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.,-+eE%₹ _abcinf\t", max_size=12),
    st.decimals(allow_nan=False, allow_infinity=False, places=3).map(str),
)


@settings(max_examples=3, deadline=None)
@given(st.lists(CELL, min_size=200, max_size=200))
def test_cells_parse_like_the_rules(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "t string")
    got = df.select(clean_amount("t", 14, 2).alias("a"), clean_amount("t", 5, 2).alias("g"),
                    clean_count("t").alias("c")).collect()
    assert [(r.a, r.g, r.c) for r in got] == [(amount(c, 14, 2), amount(c, 5, 2), count(c)) for c in cells]

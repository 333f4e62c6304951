"""Column functions against plain-Python definitions on generated inputs."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.columns import right_closed_bin, year_prefix
from tessera.plans.sensors import score_bin
from tessera.plans.wiki import normalize_title

EDGES = [-100.0 + 20 * k for k in range(15)]
values = st.one_of(
    st.floats(min_value=-150, max_value=250, allow_nan=False),
    st.sampled_from(EDGES),
    st.sampled_from([e + d for e in EDGES for d in (1e-9, -1e-9, 1e-12)]),
)


def expected_bin(x, lo=-100.0, width=20.0, n=14):
    fx = Fraction(x)
    for k in range(n):
        if Fraction(lo) + k * Fraction(width) < fx <= Fraction(lo) + (k + 1) * Fraction(width):
            return k
    return None


@settings(max_examples=15, deadline=None)
@given(st.lists(values, min_size=1, max_size=60))
def test_right_closed_bin_matches_exact_definition(spark, xs):
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    got = [r.k for r in df.select(right_closed_bin("x", -100.0, 20.0, 14).alias("k")).collect()]
    assert got == [expected_bin(x) for x in xs]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.floats(min_value=0, max_value=500, allow_nan=False),
                          st.sampled_from([0.0, 10.0, 20.0, 30.0, 10.000000001])), min_size=1, max_size=60))
def test_score_bin_matches_exact_definition(spark, xs):
    df = spark.createDataFrame([(float(x),) for x in xs], "score double")
    got = [r.k for r in df.select(score_bin("score").alias("k")).collect()]
    want = []
    for x in xs:
        fx = Fraction(x)
        want.append(None if fx <= 0 else next(k for k in range(10_000) if 10 * k < fx <= 10 * (k + 1)))
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="0123456789-/ T:Nx", max_size=12), min_size=1, max_size=40))
def test_year_prefix(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.y for r in df.select(year_prefix("s").alias("y")).collect()]
    want = [int(t[:4]) if len(t) >= 4 and t[:4].isdigit() and t[:4].isascii() else None for t in texts]
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n\x00\x1fabC_é#", max_size=10), min_size=1, max_size=40))
def test_title_normalisation(spark, titles):
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r.n for r in df.select(normalize_title(F.col("t")).alias("n")).collect()]
    want = []
    for t in titles:
        start, end = 0, len(t)
        while start < end and ord(t[start]) <= 32:
            start += 1
        while end > start and ord(t[end - 1]) <= 32:
            end -= 1
        want.append(t[start:end].replace(" ", "_"))
    assert got == want

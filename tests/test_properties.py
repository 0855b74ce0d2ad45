"""Property tests: generated inputs, checked against plain-Python versions of the rules."""

from __future__ import annotations

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tokenscope.functions.columns import counter, parse_json
from tokenscope.operators import pricing

JSON_SCALARS = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-10**12, max_value=10**12),
    st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False),
    st.from_regex(r"\s?[+-]?[0-9]{1,6}\s?", fullmatch=True), st.text(max_size=6),
    st.dictionaries(st.text(max_size=3), st.integers(), max_size=2),
)


def readable(value):
    """Whole numbers, also as text; fractions are cut; true is 1; anything else and negatives are 0."""
    if isinstance(value, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", value, re.ASCII):
        value = int(value)
    return max(0, int(value)) if type(value) in (int, float, bool) else 0


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(JSON_SCALARS, min_size=1, max_size=30))
def test_counter_matches_plain_python(spark, values):
    docs = [(i, json.dumps({"x": v})) for i, v in enumerate(values)]
    df = spark.createDataFrame(docs, "i int, line string").select("i", parse_json(F.col("line")).alias("v")).select("i", counter("v", "$.x").alias("c"))
    got = {r.i: r.c for r in df.collect()}
    assert got == {i: readable(v) for i, v in enumerate(values)}


KEYS = st.text(alphabet="abAB:- ", min_size=0, max_size=6)
RATES = st.one_of(st.none(), st.floats(min_value=0, max_value=100, allow_nan=False).map(lambda x: round(x, 3)))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(entries=st.lists(st.tuples(KEYS, RATES, RATES, RATES), min_size=1, max_size=12))
def test_price_table_matches_plain_python(spark, entries):
    rows = [(i, k, a, b, c) for i, (k, a, b, c) in enumerate(entries)]
    pl = spark.createDataFrame(rows, "entry_no int, price_key string, input_1m double, cached_1m double, output_1m double")
    got = {(r.provider_id, r.model_name): (float(r.input_1m), float(r.cached_1m), float(r.output_1m))
           for r in pricing.price_table(pl).collect()}
    want = {}
    for _, k, a, b, c in rows:
        if ":" not in k:
            continue
        provider, model = k.split(":", 1)
        want.setdefault((provider.lower(), model.lower()), tuple(round(x or 0.0, 6) for x in (a, b, c)))
    assert got == want


def test_reports_do_not_depend_on_partitioning(spark, data_root):
    from tokenscope.operators import usage

    u = spark.read.parquet(f"{data_root}/sf0.01/token_usage.parquet")
    prices = pricing.price_table(spark.read.parquet(f"{data_root}/sf0.01/price_list.parquet"))
    a = sorted(map(tuple, usage.token_usage(u, prices, "session").collect()))
    b = sorted(map(tuple, usage.token_usage(u.repartition(13, "ts"), prices, "session").collect()))
    assert a == b

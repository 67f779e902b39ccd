"""Plan shape checks and property tests on small rows built here."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from footfall.operators import counting
from footfall.plans import counts, visits
from footfall.sources import visit_codec


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_count_shuffles_on_the_id_before_counting(spark, tiny):
    plan = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple")
    text = counts.window_counts(spark, tiny)._jdf.queryExecution().explainString(plan)
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    assert "id#" in exchanges[-1]  # the first exchange (deepest in the plan) hashes on the id too
    assert "SinglePartition" not in text


visit_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "A", "b", "café", "café", ""]),
        st.sampled_from([1, 2, 352]),
        st.sampled_from(["us", "US", " us", "None", None]),
        st.floats(min_value=1.7e9, max_value=1.7e9 + 400, allow_nan=False),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(visit_rows, st.integers(0, 2**31))
def test_counts_ignore_order_and_repeats(spark, rows, seed):
    schema = "id string, account_id bigint, store_id string, timestamp double"
    shuffled = rows + rows[: len(rows) // 2]
    random.Random(seed).shuffle(shuffled)
    a = counting.window_counts(spark.createDataFrame(rows, schema)).collect()
    b = counting.window_counts(spark.createDataFrame(shuffled, schema)).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(text, st.integers(-(2**63), 2**63 - 1), st.one_of(st.none(), text),
                          st.floats(min_value=946684800, max_value=4102444799, allow_nan=False)),
                min_size=1, max_size=10))
def test_decode_undoes_encode(spark, rows):
    # Made-up visits with arbitrary text: quotes, backslashes, control and non-ASCII characters.
    df = spark.createDataFrame(rows, "id string, account_id bigint, store_id string, timestamp double")
    encoded = df.select(visit_codec.encode().alias("value"))
    back = visit_codec.decode(encoded, keep=()).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)

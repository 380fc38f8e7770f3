"""Properties checked on generated inputs: parsing matches its plain-Python rule,
deduplication is idempotent and independent of partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from portolan.functions.labels import label_code, label_text, split_city_state
from portolan.operators.dedup import latest_by_key

SPACE = st.sampled_from([" ", "\t", "\r", "  "])
WORD = st.text(alphabet="AB C'=,.é-", min_size=0, max_size=8)


def python_label(line: str) -> tuple[str, str]:
    code, after = line.split("=", 1)
    code = code.strip(" \t\r\n'")
    after = after.strip(" \t\r\n")
    if after.startswith("'"):
        last = after.rfind("'")
        inner = after[1:last] if last > 0 else ""
        return code, inner.replace("''", "'").strip(" \t\r\n")
    return code, after


def python_city_state(label: str) -> tuple[str, str | None]:
    parts = label.split(",")
    city = parts[0].strip(" \t\r\n")
    state = parts[1].strip(" \t\r\n") if len(parts) > 1 else None
    return city, state


lines = st.builds(
    lambda a, code, b, c, label, d, tail: f"{a}{code}{b}={c}{label}{d}{tail}",
    SPACE, st.text(alphabet="0123456789'AB", max_size=5), SPACE, SPACE, WORD, SPACE,
    st.sampled_from(["", " ;", "'", "' ;", "''"]),
)

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(lines, min_size=1, max_size=30))
def test_label_parsing_matches_rule(spark, raw):
    df = spark.createDataFrame([(x,) for x in raw], "line string")
    got = [tuple(r) for r in df.select(label_code("line"), label_text("line")).collect()]
    assert got == [python_label(x) for x in raw]


@SETTINGS
@given(st.lists(WORD, min_size=1, max_size=30))
def test_city_state_matches_rule(spark, labels):
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = [tuple(r) for r in df.select(split_city_state("label", 0), split_city_state("label", 1)).collect()]
    assert got == [python_city_state(x) for x in labels]


rows = st.lists(
    st.tuples(
        st.integers(0, 6), st.one_of(st.none(), st.integers(1, 3)),
        st.one_of(st.none(), st.sampled_from(["20160101", "20160102"])), st.sampled_from(["a", "b", None]),
    ),
    min_size=0, max_size=40,
)


def _order(r: tuple) -> tuple:
    return tuple((x is None, x if x is not None else 0) for x in r)


@SETTINGS
@given(rows, st.integers(1, 5))
def test_latest_by_key_is_idempotent_and_partition_free(spark, data, parts):
    schema = "k int, mon int, logged string, v string"
    df = spark.createDataFrame(data, schema)
    once = latest_by_key(df, ["k"], ["mon", "logged"])
    twice = latest_by_key(once, ["k"], ["mon", "logged"])
    shuffled = latest_by_key(df.repartition(parts), ["k"], ["mon", "logged"])
    a = sorted((tuple(r) for r in once.collect()), key=_order)
    assert a == sorted((tuple(r) for r in twice.collect()), key=_order)
    assert a == sorted((tuple(r) for r in shuffled.collect()), key=_order)
    assert len(a) == len({r[0] for r in data})
    assert set(a) <= set(data)

import pytest
from pyspark.sql import functions as F

from hueline.functions import json as J

# (text, is one strict JSON value, is one strict JSON object)
CASES = [
    ('{"a":1}', True, True),
    ('  {"a":1}\t\n', True, True),
    ('{"a":1} x', False, False),
    ('{"a":1}{"b":2}', False, False),
    ('{"a":1},{"b":2}', False, False),
    ('{"a":1}] x [', False, False),
    ("{'a':1}", False, False),
    ('#{"a":1}', False, False),
    ('{"a":1} // note', False, False),
    ('{"a":NaN}', False, False),
    ('{"a":"x', False, False),
    ('{"a":', False, False),
    ("", False, False),
    ("   ", False, False),
    ("[1, 2]", True, False),
    ('"text"', True, False),
    ("42", True, False),
    ("null", True, False),
    (' {"a":1}', False, False),
]


@pytest.fixture(scope="module")
def decoded(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "i int, t string")
    staged = J.with_json(df, "t", "any")
    staged = J.with_json(staged, "t", "obj", objects_only=True)
    return staged.orderBy("i").select((F.col("any").isNotNull()).alias("a"), (F.col("obj").isNotNull()).alias("o")).collect()


@pytest.mark.parametrize("index", range(len(CASES)))
def test_strict_json(decoded, index):
    text, any_ok, obj_ok = CASES[index]
    assert (decoded[index].a, decoded[index].o) == (any_ok, obj_ok), repr(text)


def test_column_form_matches_staged_form(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CASES], "t string")
    staged = J.with_json(df, "t", "s").select((F.col("s").isNotNull()).alias("s"), (J.parse_strict("t").isNotNull()).alias("c"))
    assert staged.where(F.col("s") != F.col("c")).count() == 0


def test_integer_typing(spark):
    df = spark.createDataFrame([(v,) for v in ['{"u":7}', '{"u":-7}', '{"u":7.0}', '{"u":7.5}', '{"u":7e0}',
                                             '{"u":"7"}', '{"u":true}', '{"u":9223372036854775807}',
                                             '{"u":9223372036854775808}']], "t string")
    rows = J.with_json(df, "t", "o").select(J.is_json_integer(J.field(F.col("o"), "u")).alias("ok")).collect()
    assert [r.ok for r in rows] == [True, True, False, False, False, False, False, True, False]

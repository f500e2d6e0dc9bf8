from pyspark.sql import functions as F

from hueline.operators.enrich import classify_lines
from hueline.operators.events import parse_events, project_events

from helpers import event, lines_df, users_df

USERS = [(1, "Ann", "ann@example.org", "France"), (2, None, "bob@example.org", "Spain"),
         (3, "Cy", "cy@example.org", "Peru")]

# Each line with the reason a batch job gives it (None = accepted).
LINES = [
    (event(1), None),
    (event(1, created="2024-03-01T03:00:00-07:00"), None),
    ('  ' + event(3) + ' ', None),
    (event(3, session="s-1", note="x" * 5000), None),
    ("", "blank"),
    ("   ", "blank"),
    ("{'user_id':1,'color':'red','source':'site','created':'2024-03-01T10:00:00Z'}", "malformed_json"),
    ("#" + event(1), "malformed_json"),
    (event(1)[:-5], "malformed_json"),
    ("[1,2]", "malformed_json"),
    (event(1) + " trailing", "malformed_json"),
    ('{"color":"red","source":"site","created":"2024-03-01T10:00:00Z"}', "missing_field"),
    (event(None), "missing_field"),
    (event(1, color=None), "missing_field"),
    (event("1"), "bad_type"),
    (event(1.5), "bad_type"),
    (event(1.0), "bad_type"),
    (event(True), "bad_type"),
    (event(9223372036854775808), "bad_type"),
    (event(1, color=5), "bad_type"),
    (event(1, created=1709287200000), "bad_type"),
    (event(1, created="2024-03-01"), "bad_timestamp"),
    (event(1, created="2024-03-01 10:00:00"), "bad_timestamp"),
    (event(1, created="2024-02-30T10:00:00"), "bad_timestamp"),
    (event(1, created="2024-03-01T10:00:00.123456Z"), "bad_timestamp"),
    (event(99), "unknown_user"),
    (event(2), "incomplete_user"),
    (event(-5), "unknown_user"),
]


def test_reasons(spark):
    lines = lines_df(spark, [v for v, _ in LINES])
    classified = classify_lines(parse_events(lines), users_df(spark, USERS))
    got = {r.line_no: r.reason for r in classified.select("line_no", "reason").collect()}
    expected = {i + 1: reason for i, (_, reason) in enumerate(LINES)}
    assert got == expected


def test_project_keeps_values_exactly(spark):
    lines = lines_df(spark, [event(1, color=" Red", source="Mobile", created="2024-03-01T10:00:00.5-00:00"),
                             event(-4, created="2024-03-01T10:00:00 Europe/Paris")])
    rows = project_events(lines).orderBy("line_no").collect()
    assert (rows[0].color, rows[0].source, rows[0].created.isoformat()) == (" Red", "Mobile", "2024-03-01T10:00:00.500000")
    assert (rows[1].user_id, rows[1].created.isoformat()) == (-4, "2024-03-01T09:00:00")


def test_quarantine_and_accepted_partition_the_input(spark):
    lines = lines_df(spark, [v for v, _ in LINES] * 2)
    classified = classify_lines(parse_events(lines), users_df(spark, USERS))
    assert classified.count() == lines.count()
    assert classified.where(F.col("reason").isNull()).count() + classified.where(F.col("reason").isNotNull()).count() == lines.count()


def test_index_rules_widen_types(spark):
    docs = spark.createDataFrame(
        [("a", event("12")), ("b", event(12, created=1709287200000)), ("c", event(" 12")), ("d", event("1.5")),
         ("e", event(12, created="1709287200000"))], "doc_id string, body string")
    rows = {r.doc_id: (r.user_id, r.created, r.reason) for r in parse_events(docs, "body", index_rules=True).collect()}
    assert rows["a"][0] == 12 and rows["a"][2] is None
    assert rows["b"][1].isoformat() == "2024-03-01T10:00:00" and rows["b"][2] is None
    assert rows["c"][2] == "bad_type" and rows["d"][2] == "bad_type"
    assert rows["e"][2] == "bad_timestamp"

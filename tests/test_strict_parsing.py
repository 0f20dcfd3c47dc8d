"""Only lines that are one JSON object with the right kinds of values are posts. All lines are made up for the test."""

from __future__ import annotations

from sentinela.operators.posts import parsed_lines

GOOD = '{"id": 1, "timestamp_ms": "1709251200000", "text": "a", "lang": "pt"}'
EXPECTED = {
    GOOD: (None, "a", "pt"),
    '{"id": 1, "timestamp_ms": 1709251200000, "text": "a", "lang": "pt"}': ("bad_time", "a", "pt"),
    GOOD + " trailing": ("not_json", None, None),
    GOOD + GOOD: ("not_json", None, None),
    GOOD.replace('"', "'"): ("not_json", None, None),
    '{"id": 1, "timestamp_ms": "1709251200000", "text": {"b": 1}, "lang": 5}': (None, None, None),
    # Repeated keys are valid JSON; the last value counts.
    '{"id": 1, "timestamp_ms": "1709251200000", "text": "a", "lang": "pt", "text": "b"}': (None, "b", "pt"),
    '{"id": 1, "timestamp_ms": "1709251200000", "user": {"id": 1, "id": 2}, "text": "a", "lang": "pt"}': (None, "a", "pt"),
    GOOD + "] [": ("not_json", None, None),
    GOOD + ", 1": ("not_json", None, None),
    "[1]": ("not_json", None, None),
    '{"limit": {"track": 3}}': ("not_post", None, None),
}


def test_lines_get_their_reason_and_only_string_fields(spark):
    lines = spark.createDataFrame([(line, None) for line in EXPECTED], "value string, received_at timestamp")
    rows = parsed_lines(lines).select("line", "reason", "post.text", "post.lang").collect()
    assert {r.line: (r.reason, r.text, r.lang) for r in rows} == EXPECTED


def test_text_fields_of_reposts_are_checked_too(spark):
    inner = '{"id": 2, "text": {"a": 1}, "lang": 3, "user": {"id": 4, "name": ["x"]}}'
    line = GOOD[:-1] + f', "user": {{"id": 5, "name": "n"}}, "retweeted_status": {inner}}}'
    rows = parsed_lines(spark.createDataFrame([(line, None)], "value string, received_at timestamp"))
    post = rows.select("post.*").first()
    assert (post.user.id, post.user.name) == (5, "n")
    assert post.retweeted_status.asDict(recursive=True) == {
        "id": 2, "text": None, "lang": None, "retweet_count": None, "favorite_count": None,
        "user": {"id": 4, "name": None, "followers_count": None},
    }


def test_each_line_is_parsed_once(spark):
    from tests.test_plans import plan_text

    lines = spark.createDataFrame([(GOOD, None)], "value string, received_at timestamp").where("length(value) > 1")
    plan = plan_text(parsed_lines(lines).where("reason is null and post.lang = 'pt'").select("post.text", "post.user.id"))
    generate = max((part for part in plan.split("\n\n") if "inline" in part), key=len)
    assert generate.count("from_json(") == 1 and generate.count("parseJson") <= 1

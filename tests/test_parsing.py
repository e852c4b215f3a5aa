"""Line parsing: edge cases, reject reasons, fail-fast mode, round trip."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import Row

from rillet.operators import records as rec

# Lines made up for the test, many deliberately malformed or corrupted:
# (line, expected parse or None, expected reject reason).
CASES = [
    (b"Mina,10,3", ("Mina", 10, 3), None),
    (b"Mina,+5,-2", ("Mina", 5, -2), None),
    (b"Mina,1,2,extra", ("Mina", 1, 2), None),
    (b",1,2", ("", 1, 2), None),
    (b"Mina,007,0", ("Mina", 7, 0), None),
    (b"Mina,1", None, "too_few_fields"),
    (b"Mina,1,", None, "too_few_fields"),
    (b"Mina,,", None, "too_few_fields"),
    (b"", None, "too_few_fields"),
    (b"Mina, 5,2", None, "not_integer"),
    (b"Mina,5.0,2", None, "not_integer"),
    (b"Mina,5,2\r", None, "not_integer"),
    (b"Mina;5;2", None, "too_few_fields"),
    ('Mina,٥,2'.encode(), None, "not_integer"),
    (b'"a,b",1,2', None, "not_integer"),
    (b"Mina,2147483648,1", None, "out_of_range"),
    (b"Mina,-2147483649,1", None, "out_of_range"),
    (b"Mina,x,99999999999", None, "not_integer"),
    (b"Mina,-2147483648,2147483647", ("Mina", -2147483648, 2147483647), None),
    (b"\xffMina,1,2", None, "bad_utf8"),
    (None, None, "null_value"),
]


@pytest.fixture()
def lines(spark):
    rows = [Row(offset=i, value=v) for i, (v, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "offset bigint, value binary")


def test_valid_lines_parse(lines):
    got = {r.offset: (r.name, r.point, r.xp) for r in rec.parse_lines(lines, keep=["offset"]).collect()}
    want = {i: parsed for i, (_, parsed, _) in enumerate(CASES) if parsed is not None}
    assert got == want


def test_reject_reasons(lines):
    got = {r.offset: r.reason for r in rec.line_rejects(lines, keep=["offset"]).collect()}
    want = {i: reason for i, (_, _, reason) in enumerate(CASES) if reason is not None}
    assert got == want


def test_reject_keeps_raw_text_with_replacement(lines):
    raws = {r.offset: r.raw for r in rec.line_rejects(lines, keep=["offset"]).collect()}
    assert raws[len(CASES) - 2] == "�Mina,1,2"
    assert raws[len(CASES) - 1] is None


def test_fail_fast_stops_at_invalid_line(lines):
    with pytest.raises(PySparkException):
        rec.parse_lines(lines, keep=["offset"], fail_fast=True).select("name").collect()


def test_fail_fast_passes_valid_input(spark):
    df = spark.createDataFrame([("a,1,2",), ("b,3,4",)], "value string")
    assert rec.parse_lines(df, fail_fast=True).count() == 2


def test_product_does_not_wrap(spark):
    df = spark.createDataFrame([("Mina,50000,50000",)], "value string")
    out = rec.multiply(rec.parse_lines(df, rec.SCORE_FIELDS), "score", "level", "total_score").first()
    assert out.total_score == 2_500_000_000


def test_text_lines_parse_without_utf8_check(spark):
    df = spark.createDataFrame([("Mina,1,2",), ("name,point,xp",)], "value string")
    assert [tuple(r) for r in rec.parse_lines(df).collect()] == [("Mina", 1, 2)]


names = st.text(alphabet=st.characters(blacklist_characters=",\n", blacklist_categories=("Cs",)), max_size=12)
ints = st.integers(min_value=-(2**31), max_value=2**31 - 1)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(names, ints, ints), min_size=1, max_size=20))
def test_csv_encoding_inverts_parsing(spark, rows):
    df = spark.createDataFrame(rows, "name string, point int, xp int")
    back = rec.parse_lines(rec.encode_csv(df, ["name", "point", "xp"]))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_csv_null_token(spark):
    df = spark.createDataFrame([(None, 1, 2)], "name string, point int, xp int")
    assert rec.encode_csv(df, ["name", "point", "xp"]).first().value == "null,1,2"


def test_processing_time_refuses_existing_column(spark):
    df = spark.createDataFrame([(1,)], "event_time int")
    with pytest.raises(ValueError):
        rec.add_processing_time(df)


def test_tuple_round_trip(spark):
    df = spark.createDataFrame([("a", 1, 2)], "name string, point int, xp int")
    tup = rec.to_tuple(df, ["name", "point", "xp"])
    assert tup.columns == ["_1", "_2", "_3"]
    assert rec.from_tuple(tup, ["name", "point", "xp"]).collect() == df.collect()
    assert rec.from_record(rec.to_record(df)).collect() == df.collect()


def test_select_alias(spark):
    df = spark.createDataFrame([("a", 1, 2)], "name string, point int, xp int")
    assert rec.select_alias(df, {"name": "player", "point": "score"}).columns == ["player", "score"]


def test_status_tagging_matches_parse_and_rejects(lines):
    tagged = rec.parse_with_status(lines, keep=["offset"])
    parsed = tagged.where("status = 'parsed'").select("offset", "name", "point", "xp")
    rejected = tagged.where("status = 'rejected'").select("offset", "raw", "reason")
    assert sorted(parsed.collect()) == sorted(rec.parse_lines(lines, keep=["offset"]).collect())
    assert sorted(rejected.collect(), key=repr) == sorted(rec.line_rejects(lines, keep=["offset"]).collect(), key=repr)


INT32 = range(-(2**31), 2**31)


def python_rules(line):
    """The line rules written plainly in Python, as the test's own statement."""
    import re

    if line is None:
        return None, "null_value"
    fields = line.split(",")
    kept = line.rstrip(",").split(",") if line.rstrip(",") else []
    if line == "" or len(kept) < 3:
        return None, "too_few_fields"
    shaped = [re.fullmatch(r"[+-]?[0-9]+", f) is not None for f in fields[1:3]]
    if not all(shaped):
        return None, "not_integer"
    values = [int(f) for f in fields[1:3]]
    if not all(v in INT32 for v in values):
        return None, "out_of_range"
    return (fields[0], values[0], values[1]), None


# Random lines made up for the test from an alphabet chosen to hit the rules.
alphabet = st.sampled_from(["0", "1", "7", "9", "+", "-", ",", " ", "a", "\r", "\n", "٥", "é", "2147483648"])
line_text = st.lists(alphabet, max_size=14).map("".join)


@settings(max_examples=30, deadline=None)
@given(st.lists(line_text, min_size=1, max_size=30))
def test_parser_matches_plain_rules(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    parsed = {r.i: (r.name, r.point, r.xp) for r in rec.parse_lines(df, keep=["i"]).collect()}
    reasons = {r.i: r.reason for r in rec.line_rejects(df, keep=["i"]).collect()}
    for i, line in enumerate(lines):
        want, reason = python_rules(line)
        assert parsed.get(i) == want, (line, parsed.get(i), want)
        assert reasons.get(i) == reason, (line, reasons.get(i), reason)


def test_lines_are_stored_when_all_or_none_are_valid(spark, scratch):
    from rillet.plans.tables import store_parsed

    # "bad line" is made up to be invalid.
    for i, (lines, counts) in enumerate([(["a,1,2"], (1, 0)), (["bad line"], (0, 1)), ([], (0, 0))]):
        df = spark.createDataFrame([(line,) for line in lines], "value string")
        tables = store_parsed(rec.parse_with_status(df, rec.PLAYER_FIELDS), f"{scratch}/{i}", (), rec.PLAYER_FIELDS)
        assert tuple(t.count() for t in tables) == counts

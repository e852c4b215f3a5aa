"""Strict decoding and exact encoding of JSON point messages."""

import json
from hypothesis import strategies as st
from rillet.operators import records as rec

# Payloads made up for the test, decodable or not.
PAYLOADS = [
    (b'{"name": "Mina", "point":7}', ("Mina", 7)),
    (b'{"name": "M\\u00e9\\"x", "point":-3}', ('Mé"x', -3)),
    (b'  {"point":1, "name":"a", "extra":[1,2]}  ', ("a", 1)),
    (b'{"name": "a"b", "point":5}', None),
    (b'{"name": "Quil', None),
    (b"{}", None),
    (b'{"name": null, "point":1}', None),
    (b'{"name": 12, "point":1}', None),
    (b'{"name": "x", "point":7.0}', None),
    (b'{"name": "x", "point":1e2}', None),
    (b'{"name": "x", "point":"7"}', None),
    (b'{"name": "x", "point":2147483648}', None),
    (b'{"name": "x", "point":3} tail', None),
    (b'[{"name": "x", "point":3}]', None),
    (b'{"name": "\xff", "point":3}', None),
    (None, None),
]


def test_point_message_text_and_escaping(spark):
    df = spark.createDataFrame([("Mina", 7), ('a"b', 1)], "name string, point int")
    values = [r.value for r in rec.encode_point_message(df).collect()]
    assert values[0] == '{"name": "Mina", "point":7}'
    assert json.loads(values[1]) == {"name": 'a"b', "point": 1}


def test_json_object_keeps_nulls(spark):
    df = spark.createDataFrame([(None, 1)], "name string, point int")
    assert json.loads(rec.encode_json(df, ["name", "point"]).first().value) == {"name": None, "point": 1}


def python_decode(payload):
    """The decoding rules written plainly with Python's json module."""
    if payload is None:
        return None
    try:
        text = payload.decode("utf-8")

        def refuse(_name):
            raise ValueError("not JSON")

        obj = json.loads(text, parse_constant=refuse)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    name, point = obj.get("name"), obj.get("point")
    if not isinstance(name, str) or isinstance(point, bool) or not isinstance(point, int):
        return None
    if not -(2**31) <= point < 2**31:
        return None
    return name, point



# Payloads made up for the test from fragments that hit the decoding rules.
names = st.sampled_from(['"Mina"', '""', '"a\\"b"', '"\\u00e9"', "null", "12", "true", '["x"]'])
points = st.sampled_from(["7", "-3", "0", "-0", "7.0", "1e2", '"7"', "2147483647", "2147483648", "-2147483649",
                          "null", "false", "99999999999999999999"])
extras = st.sampled_from(["", ', "extra": [1, 2]', ', "point": 5', ', "x": {"y": null}'])
tails = st.sampled_from(["", " ", "  \n", " tail", "}", ",{}"])


@st.composite
def payloads(draw):
    body = "{" + '"name": ' + draw(names) + ', "point":' + draw(points) + draw(extras) + "}"
    text = " " * draw(st.integers(0, 2)) + body + draw(tails)
    cut = draw(st.integers(0, len(text)))
    if draw(st.booleans()):
        text = text[:cut]
    return text.encode("utf-8")

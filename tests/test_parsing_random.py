"""Typing and sentence parsing on many random texts, against plain Python versions of the rules."""

from __future__ import annotations

import datetime as dt
import random
import re

from roadstar.functions import parsing as P

INT64 = (-(2**63), 2**63 - 1)


def _measure(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if INT64[0] <= v <= INT64[1] else None


def _field(line, pattern):
    m = re.search(pattern, line)
    return m.group(1) or None if m else None


def _weather_date(text):
    if text is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%d/%m/%Y").date()
    except ValueError:
        return None


def test_measures_match_rule(spark):
    rnd = random.Random(5)
    alphabet = "0123456789 +-.xe\t"
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(0, 8))) for _ in range(3000)]
    texts += [" 42 ", "9223372036854775807", "9223372036854775808", "-9223372036854775808", "+0", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(P.parse_measure("t")).collect()]
    assert got == [_measure(t) for t in texts]


def test_weather_fields_match_rule(spark):
    rnd = random.Random(9)
    pieces = ["Region", "of ", " of", " on ", " on", " at ", "at ", " the", "the weather was reported: ", "reported: ",
              "Q0712", "01/04/2006", "31/02/2009", "08:15", "24:00", "7:05", "Ice on road", "Fine", " ", "x"]
    lines = ["".join(rnd.choice(pieces) for _ in range(rnd.randrange(0, 9))) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = df.select(
        P.extract_field("value", P.WEATHER_AUTHORITY_PATTERN),
        P.extract_field("value", P.WEATHER_DATE_TEXT_PATTERN),
        P.extract_field("value", P.WEATHER_TIME_TEXT_PATTERN),
        P.extract_field("value", P.WEATHER_CONDITION_PATTERN),
        P.parse_weather_date(P.extract_field("value", P.WEATHER_DATE_TEXT_PATTERN)),
    ).collect()
    for line, row in zip(lines, got):
        date_text = _field(line, r"(?s) on (.*) at")
        want = (
            _field(line, r"(?s)of (.*) on"),
            date_text,
            _field(line, r"(?s)at (.*) the"),
            _field(line, r"(?s)reported: (.*)"),
            _weather_date(date_text),
        )
        assert tuple(row) == want, line


def test_count_dates_match_rule(spark):
    rnd = random.Random(2)
    texts = []
    for _ in range(2000):
        y, m, d = rnd.randrange(1999, 2020), rnd.randrange(0, 14), rnd.randrange(0, 33)
        base = f"{y:04d}-{m:02d}-{d:02d}"
        texts.append(rnd.choice([base, base + " 00:00:00", base + "T00:00", base[:-1], "unknown", " " + base]))
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(P.parse_count_date("t")).collect()]

    def rule(t):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?", t):
            return None
        try:
            return dt.date.fromisoformat(t[:10])
        except ValueError:
            return None

    assert got == [rule(t) for t in texts]

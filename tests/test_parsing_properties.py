"""Day parsing and fixed-width slicing against straightforward Python versions, on random text."""

import datetime
import random
import re

from climetric.functions.dates import parse_daily_date
from climetric.schema import INVENTORY_LAYOUT, STATION_LAYOUT
from climetric.sources.fixed_width import parse_fixed_width


def python_day(text):
    if text is None or not re.fullmatch(r"[0-9]{8}", text):
        return None
    try:
        return datetime.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


def random_day_texts(n, seed):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        kind = rnd.random()
        if kind < 0.5:
            out.append(f"{rnd.randint(1900, 2100):04d}{rnd.randint(0, 13):02d}{rnd.randint(0, 32):02d}")
        elif kind < 0.7:
            out.append(f"{rnd.randint(1, 9999):04d}02{rnd.choice([28, 29, 30]):02d}")
        elif kind < 0.9:
            out.append("".join(rnd.choice("0123456789-/ +x") for _ in range(rnd.randint(0, 10))))
        else:
            out.append(None)
    return out


def test_day_parsing_matches_python(spark):
    texts = random_day_texts(4000, 1)
    df = spark.createDataFrame([(t,) for t in texts], "obs_date string")
    got = [r[0] for r in df.select(parse_daily_date("obs_date")).collect()]
    assert got == [python_day(t) for t in texts]


def python_field(line, start, length, kind):
    text = line[start - 1 : start - 1 + length].strip(" ")
    if text == "":
        return None
    if kind == "string":
        return text
    try:
        if kind == "int":
            return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else None
        return float(text) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text) else None
    except ValueError:
        return None


def random_lines(n, seed, width):
    """Made-up fixed-width lines: digits, signs, spaces, tabs and non-ASCII letters, often cut short."""
    rnd = random.Random(seed)
    alphabet = "0123456789 .-ABCXYZéÅ\t"
    return ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, width))) for _ in range(n)]


def test_fixed_width_matches_python(spark):
    for layout, width in ((STATION_LAYOUT, 90), (INVENTORY_LAYOUT, 48)):
        lines = random_lines(1500, width, width)
        df = spark.createDataFrame([(v,) for v in lines], "line_text string")
        got = [tuple(r) for r in parse_fixed_width(df, layout).collect()]
        kinds = [f.dtype.simpleString() for f in layout.fields]
        expected = [
            tuple(python_field(line, f.start, f.length, kind) for f, kind in zip(layout.fields, kinds))
            for line in lines
        ]
        assert got == expected

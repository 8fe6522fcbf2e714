"""Property checks against plain-Python statements of the rules."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyframe.operators import readings as rd
from tallyframe.operators import wordcount as wc

ALPHABET = ["a", "b", "B", " ", " ", "\t", "\n", "\r", "\r\n", "\x0b", "\x0c", "\xa0", ",", "é"]


def python_lines(value):
    if value is None:
        return []
    for end in ("\r\n", "\n", "\r"):
        if value.endswith(end):
            value = value[: -len(end)]
            break
    return re.split(r"\r\n|\n|\r", value)


def python_tokens(line, mode):
    if mode == "space":
        return [t for t in line.split(" ") if t != ""]
    if mode == "space_raw":
        if line and set(line) == {" "}:
            return []
        return line.rstrip(" ").split(" ")
    ws = " \t\x0b\x0c"
    if line and all(c in ws for c in line):
        return []
    return re.split(r"[ \t\x0b\x0c]+", line.rstrip(ws))


@pytest.fixture(scope="module")
def random_values():
    rng = random.Random(20260109)
    values = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    return values + [None, ""]


@pytest.mark.parametrize("mode", ["space", "whitespace", "space_raw"])
def test_word_counts_match_the_rule(spark, random_values, mode):
    want = Counter(t for v in random_values for line in python_lines(v)
                   for t in python_tokens(line, mode))
    df = spark.createDataFrame([(v,) for v in random_values], "value string").repartition(5)
    got = {r["word"]: r["n"] for r in wc.word_count(df, mode).collect()}
    assert got == dict(want)


def test_band_rule_matches_python(spark):
    rng = random.Random(7)
    fields = ["9.99", "10", "10.0", "30", "30.0000009", "9.9999999", "31", "-5", "+35", "1e1",
              "NaN", "Infinity", "-Infinity", "n/a", "31,5", ""]
    values = [rng.choice(["d", "", "x y"]) + rng.choice([" ", "\t", "  "]) + rng.choice(fields)
              for _ in range(300)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "reading_id long, value string")
    got = {r["reading_id"]: r["band"] for r in rd.parse_readings(df).collect()}
    for i, v in enumerate(values):
        parts = re.split(r"[ \t\n\x0b\x0c\r]+", re.sub(r"[ \t\n\x0b\x0c\r]+$", "", v))
        band = None
        if len(parts) >= 2:
            t = parts[1]
            ok = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t) or t in (
                "NaN", "Infinity", "-Infinity")
            if ok:
                x = float(np.float32(float(t)))
                band = None if x != x else ("Hot" if x > 30 else "Cold" if x < 10 else None)
        assert got[i] == band, (v, got[i], band)

"""Property tests: text and date expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from tallyline.functions.text import edit_distance, sentences_of_words, split_on_spaces

# Made-up text drawn from characters that matter to the rules.
texts = st.text(alphabet="aAbBiIlL zZé1 .!?\t#-", max_size=30)


def _sentences(text: str) -> list:
    pieces, start = [], 0
    for i, ch in enumerate(text):
        cut = ch in "!?"
        if ch == ".":
            nxt = re.search(r"[^\W_]", text[i + 1 :])
            cut = nxt is None or not nxt.group(0).islower()
        if cut:
            pieces.append(text[start : i + 1])
            start = i + 1
    pieces.append(text[start:])
    words = [re.findall(r"[^\W_]+", p) for p in pieces]
    return [w for w in words if w]


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@settings(max_examples=20, deadline=None)
@given(st.lists(texts, min_size=1, max_size=30))
def test_text_rules(spark, rows):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "id int, t string")
    out = df.select(
        "id",
        sentences_of_words("t").alias("s"),
        split_on_spaces("t").alias("p"),
        edit_distance("t", "Bill").alias("d"),
    ).collect()
    for r in out:
        text = rows[r.id]
        assert r.s == _sentences(text), text
        assert r.p == text.split(" "), text
        assert r.d == _levenshtein(text, "Bill"), text


def _short_date(text):
    if text is None or not re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date(2000 + int(text[6:8]), int(text[0:2]), int(text[3:5]))
    except ValueError:
        return None


dates = st.one_of(
    st.builds(lambda m, d, y: f"{m:02d}-{d:02d}-{y:02d}", st.integers(0, 13), st.integers(0, 32), st.integers(0, 99)),
    st.text(alphabet="0123456789-/ ", max_size=10),
    st.none(),
)

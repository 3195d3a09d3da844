"""Text features, search filters and tokens on hand-built descriptions.

All accounts, names, descriptions and amounts here are made up for the tests.
"""

from __future__ import annotations

from tallyline.operators.text import (
    count_tokens,
    fuzzy_filter,
    regex_filter,
    tokenize,
    with_search_features,
    with_text_features,
)

# text, slice(2,3), position of Bill, distance to Bill, kept by the search, sentences
DESCRIPTIONS = [
    ("Bill", "ill", 1, 0, False, [["Bill"]]),
    ("My Bill", "y B", 4, 3, False, [["My", "Bill"]]),
    ("Gas Bill", "as ", 5, 4, True, [["Gas", "Bill"]]),
    ("phone bill", "hon", 0, 7, False, [["phone", "bill"]]),
    ("Big Valley Fuel", "ig ", 0, 11, True, [["Big", "Valley", "Fuel"]]),
    ("Bill paid. Thank you!", "ill", 1, 17, True, [["Bill", "paid"], ["Thank", "you"]]),
    ("Café Bill", "afé", 6, 5, True, [["Café", "Bill"]]),
    ("", "", 0, 4, False, []),
    (None, None, None, None, False, None),
    ("Check #61744  ", "hec", 0, 14, False, [["Check", "61744"]]),
    ("Paid St. Mary bill. then lunch! ok? yes", "aid", 0, 36, False,
     [["Paid", "St"], ["Mary", "bill", "then", "lunch"], ["ok"], ["yes"]]),
    ("...", "..", 0, 4, False, []),
]


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_distances_agree_with_brute_force():
    for text, *_rest in DESCRIPTIONS:
        if text is not None:
            assert _levenshtein(text, "Bill") == _rest[2], text


def _df(spark):
    return spark.createDataFrame([(i, d[0]) for i, d in enumerate(DESCRIPTIONS)], "id int, Description string")


def test_text_features(spark):
    rows = {r.id: r for r in with_text_features(_df(spark), "Description", "Bill").collect()}
    for i, (text, sl, pos, dist, _kept, sentences) in enumerate(DESCRIPTIONS):
        r = rows[i]
        assert r.Description_2_3 == sl, text
        assert r.bill_position == pos, text
        assert r.bill_distance == dist, text
        assert r.description_length == (None if text is None else len(text))
        assert r.sentences == sentences, text


def test_fuzzy_filter_keeps_long_texts_holding_the_letters_in_order(spark):
    kept = {r.Description for r in fuzzy_filter(_df(spark), "Description", "Bill").collect()}
    assert kept == {d[0] for d in DESCRIPTIONS if d[4]}


def test_search_features_columns(spark):
    out = with_search_features(_df(spark), "Description", "Bill", sentences=True)
    assert out.columns == ["id", "Description", "bill_position", "bill_distance", "sentences"]


def test_regex_filter_means_contains_capital_a(spark):
    df = spark.createDataFrame([("ATM",), ("a",), ("Á",), ("bAnk",), (None,), ("",)], "Description string")
    kept = sorted(r.Description for r in regex_filter(df, "Description", "[A-M]*A").collect())
    assert kept == ["ATM", "bAnk"]


def test_tokens_split_on_single_spaces_only(spark):
    df = spark.createDataFrame([(1, "a b  a"), (2, " x\ty "), (3, ""), (4, None)], "AccountId int, Description string")
    toks = sorted((r.AccountId, r.word) for r in tokenize(df, "Description", keep=["AccountId"]).collect())
    assert toks == sorted([(1, "a"), (1, "b"), (1, ""), (1, "a"), (2, ""), (2, "x\ty"), (2, ""), (3, "")])
    counts = {r.word: r["count"] for r in count_tokens(tokenize(df, "Description")).collect()}
    assert counts == {"a": 2, "b": 1, "": 4, "x\ty": 1}

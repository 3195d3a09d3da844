"""Slips in amounts, batches, ranked search and delivery changes against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import re
from collections import Counter

import pytest
from tallyline.operators.deliveries import delivery_changes
from tallyline.operators.search import search, store_index

LEDGER = "AccountId bigint, TranDate string, TranRef bigint, TranAmount double, Description string"
LOOKUP = "AccountId bigint, AccountName string"
LINES = "AccountName string, TranDate string, TranRef bigint, TranAmount double, Description string, StatementFile string"
ACCOUNTS = [(1, "Main"), (1, "Main"), (1, "Other"), (2, "Side"), (3, None)]
DAYS = ["03-01-21", "03-02-21", "03-05-21", "03-07-21", "3/01/2021", None]


def _late(entry_day, line_day) -> int | None:
    days = [dt.datetime.strptime(d, "%m-%d-%y") if d and len(d) == 8 else None for d in (entry_day, line_day)]
    return None if None in days else (days[1] - days[0]).days


def _slip(a: int, b: int) -> str | None:
    if a == -b:
        return "sign"
    if (a < 0) != (b < 0) or a == b:
        return None
    small, large = sorted((abs(a), abs(b)))
    s, t = str(small), str(large)
    if (large + 5) // 10 == small:
        return "shift"
    if any(t[:k] + t[k + 1] + t[k] + t[k + 2 :] == s for k in range(len(t) - 1)):
        return "swap"
    return "drop" if any(t[:k] + t[k + 1 :] == s for k in range(len(t))) else None


def test_ranked_search(spark, tmp_path):
    texts = ["Bill payment", "bill BILL bill", "Bills", None, "", "payment of the électricité bill, no. 12", "Électricité 12", "bill payment"]
    rows = [(k, t) for k, t in enumerate(texts)]
    store_index(spark.createDataFrame(rows, "id int, text string"), "text", str(tmp_path / "index"))
    words = {k: re.findall(r"[^\W_]+", t.lower()) for k, t in rows if t is not None}
    mean = sum(map(len, words.values())) / len(words)
    for query in ("Bill payment", "PAYMENT: bill, bill", "électricité", "nothing", ""):
        wanted = {}
        for word in set(re.findall(r"[^\W_]+", query.lower())):
            n = sum(word in w for w in words.values())
            for k, own in words.items():
                if f := own.count(word):
                    rarity = math.log(1 + (len(words) - n + 0.5) / (n + 0.5))
                    wanted[k] = wanted.get(k, 0) + rarity * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(own) / mean))
        found = {r.id: r.score for r in search(spark, str(tmp_path / "index"), query).collect()}
        assert found == pytest.approx(wanted)


def test_delivery_changes(spark):
    rng = random.Random(3)

    def line():
        return (rng.choice("AB"), rng.choice(["d", None]), rng.choice([None, *range(12)]), rng.choice([1.0, 2.0, None]), "x", rng.choice("fg"))

    first = [line() for _ in range(80)]
    second = rng.sample(first, 60) + [line() for _ in range(15)]
    old, new = Counter(first) - Counter(second), Counter(second) - Counter(first)
    keys = [Counter((r[5], r[0], r[2]) for r in side.elements()) for side in (old, new)]
    wanted = Counter()
    for side, rows in ((0, old), (1, new)):
        for r in rows.elements():
            key = r[5], r[0], r[2]
            if r[2] is not None and keys[0][key] == keys[1][key] == 1:
                if side == 0:
                    other = next(s for s in new if (s[5], s[0], s[2]) == key)
                    wanted["altered", *key, r[1], other[1], r[3], other[3], r[4], other[4]] += 1
            else:
                values = [v for c in (1, 3, 4) for v in ((r[c], None) if side == 0 else (None, r[c]))]
                wanted[("removed", "added")[side], *key, *values] += 1
    found = delivery_changes(spark.createDataFrame(first, LINES), spark.createDataFrame(second, LINES)).collect()
    assert {r.change for r in found} == {"removed", "added", "altered"}
    assert Counter(map(tuple, found)) == wanted

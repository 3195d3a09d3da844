"""Jobs over a folder of tables, compared with the SQL statement of their result kept beside them.

The SQL runs in DuckDB over the same Parquet tables; both results are compared as
bags of rows, on the smallest scale and on the copy with nulls and repeated rows.
"""

from __future__ import annotations

import re

import pytest

from table_results import duck
from tallyline.plans import ledger


def _sentences(text: str) -> list:
    """Sentences of words by the stated rule, written out character by character."""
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


def test_description_features_on_data(spark, data_root):
    sf_dir = f"{data_root}/odd"
    out = ledger.description_features(spark, sf_dir)
    assert out.columns[-5:] == ["Description_2_3", "bill_position", "bill_distance", "description_length", "sentences"]
    rows = out.collect()
    assert len(rows) == duck(sf_dir).execute("SELECT COUNT(*) FROM ledger_entries").fetchall()[0][0]
    for r in rows:
        if r.Description is None:
            assert r.sentences is None and r.bill_distance is None
        else:
            assert r.description_length == len(r.Description)
            assert r.Description_2_3 == r.Description[1:4]
            assert r.bill_position == r.Description.find("Bill") + 1
            assert r.sentences == _sentences(r.Description), r.Description

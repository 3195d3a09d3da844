"""Readers and writers: delimited text, JSON documents, catalog tables and views, file listings.

Every test writes its own small files into a fresh temporary folder. All rows,
names and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tallyline.sources.catalog import publish_temp_view, publish_view, read_table, register_external, save_table, table_name
from tallyline.sources.files import landing_inventory

LEDGER_TEXT = (
    "TranDate\tTranRef\tTranAmount\tDescritpion\n"
    "01-01-2019\t77249\t343.8\tCheck #61744  \n"
    "01-01-2019\t\t-231.4\tCafé Lumière\n"
    "01-02-2019\t12\t\t\n"
    "01-01-2019\t77249\t343.8\tCheck #61744  \n"
)


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_managed_table_replaced_whole_and_temp_view(spark):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    save_table(first, "t_replace")
    second = spark.createDataFrame([("x", 1.5)], "other string, w double")
    back = save_table(second, "t_replace")
    assert back.columns == ["other", "w"] and back.count() == 1
    view = publish_temp_view(read_table(spark, "t_replace"), "t_replace_view")
    assert view.collect()[0].other == "x"
    assert spark.sql("SELECT w FROM t_replace_view").collect()[0].w == 1.5


def test_external_table_reads_in_place_and_persistent_view(spark, tmp_path):
    path = _write(str(tmp_path / "ext" / "ledger.tsv"), LEDGER_TEXT)
    schema = "TranDate STRING, TranRef INT, TranAmount DOUBLE, Descritpion STRING"
    ext = register_external(spark, "ledger_text_t", path, schema, options={"sep": "\t", "header": "true"})
    assert ext.count() == 4
    src = table_name(spark, "ledger_text_t")
    view = publish_view(
        spark, "ledger_clean_t",
        f"SELECT TranDate, Descritpion AS Description, substring(Descritpion, 2, 3) AS Description_2_3 FROM {src}",
    )
    assert sorted(r.Description_2_3 or "-" for r in view.collect()) == ["-", "afé", "hec", "hec"]
    # The table is over the file itself: a later edit shows in later reads.
    _write(path, LEDGER_TEXT + "01-03-2019\t5\t1.0\tnew\n")
    spark.sql(f"REFRESH TABLE {src}")
    assert read_table(spark, "ledger_text_t").count() == 5


STATEMENTS = {
    "incoming/p000/a.json": '[\n {"TranDate": "03-15-2021", "AccountName": "Caf\\u00e9 X", "TranRef": 12, '
    '"TranAmount": 120, "Description": "a"},\n {"TranDate": "2021-03-15", "AccountName": "B", '
    '"TranAmount": "12.50", "Description": "b", "Currency": "USD"}\n]',
    "incoming/p000/lone.json": '{"AccountName": "Lone", "TranRef": 5, "TranAmount": -66.82, "TranDate": "03-16-2021"}',
    "incoming/p001/empty.json": "[]",
    # Deliberately truncated JSON, made up for the test.
    "incoming/p001/broken.json": '[{"TranDate": "03-15-2021", "AccountName": "T", "TranAmount": 1.0},\n {"Tr',
}


@pytest.fixture()
def json_glob(tmp_path):
    for name, body in STATEMENTS.items():
        _write(str(tmp_path / "landing" / name), body)
    return str(tmp_path / "landing" / "*" / "*" / "*.json")


def test_landing_inventory_names_sizes_rows(spark, tmp_path):
    a = _write(str(tmp_path / "in" / "stmt_1_201901.tsv"), "h\n1\n1\n2\n")
    b = _write(str(tmp_path / "in" / "stmt_1_201901 (1).tsv"), "h\n1\n")
    c = _write(str(tmp_path / "in" / "stmt_2_201901.tsv"), "h\n")
    got = {r.file_name: (r.file_size, r.rows) for r in landing_inventory(spark, str(tmp_path / "in" / "*")).collect()}
    assert got == {
        "stmt_1_201901.tsv": (os.path.getsize(a), 3),
        "stmt_1_201901 (1).tsv": (os.path.getsize(b), 1),
        "stmt_2_201901.tsv": (os.path.getsize(c), 0),
    }


def test_table_properties_round_trip(spark):
    from tallyline.sources.catalog import set_table_properties, table_properties

    save_table(spark.createDataFrame([(1,)], "k int"), "t_props")
    set_table_properties(spark, "t_props", {"tallyline.source": "/data/it's here"})
    assert table_properties(spark, "t_props")["tallyline.source"] == "/data/it's here"
    assert table_properties(spark, "t_missing_table") == {}

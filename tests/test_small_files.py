"""Folders of many small files, listed and read by tasks. All rows are made up for the tests."""

from __future__ import annotations

import os

import pytest

from table_results import bag
from tallyline.sources.files import landing_inventory

HEADER = "AccountName\tTranDate\tTranRef\tTranAmount\tDescription\n"


def _files(folder, texts: dict[str, str]) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, text in texts.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_text(text, encoding="utf-8", newline="")
    return str(folder)


def test_inventory_is_not_listed_on_the_driver(spark, tmp_path):
    folder = _files(tmp_path / "in", {"a (1).tsv": "h\r\n1\r\n2", "b.tsv": "h\r1\r\r", "é%20.tsv": "h\n", "none.tsv": "", "_x.tsv": "h\n1\n", "c.txt": "h\n"})
    found = landing_inventory(spark, folder, file_pattern="*.{tsv,csv}")
    assert found.inputFiles() == []
    assert bag(found.collect()) == bag([("a (1).tsv", 7, 2), ("b.tsv", 5, 2), ("é%20.tsv", 2, 0)])


JSON_FILES = {"a/one.json": '[{"TranRef": 1}, {"TranRef": 2}]', "b c.json": '{"TranRef": 3}', "a/cut.json": '[{"TranRef": 4}, {"Tran', "none.json": "", "x.txt": "[]"}

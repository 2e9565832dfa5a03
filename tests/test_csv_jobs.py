"""The CSV jobs on a vendor's file with moved, extra and oddly named columns. The file is made up for the test."""

from __future__ import annotations

import csv
import os
from periodcast.sources.csv import read_feed_csv

HEADER = ["DAY_DATE", "VALUE", "region.code", "TICKER", "PERIODEND", "CUMULATIVEVALUE", "INDEXNAME", "DURATION", "a `note`", "COMMENT"]
INDEX = 'Say ""so"", "twice", \\ and é'


def write_file(folder, rows):
    os.makedirs(folder)
    with open(f"{folder}/vendor.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([HEADER, *rows])
    return folder


def read_lines(folder):
    """All data rows of the CSV files in a folder, as Python's own reader sees them."""
    found, headers = [], set()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".csv"):
            with open(f"{folder}/{name}", encoding="utf-8", newline="") as file:
                header, *rows = csv.reader(file)
            headers.add(tuple(header))
            found += [dict(zip(header, row, strict=True)) for row in rows]
    assert len(headers) == 1
    return list(headers.pop()), found


def test_texts_survive_a_round_trip(spark, tmp_root):
    from periodcast.sources.csv import write_csv

    texts = ['he said ""hi"", twice', '"', "a\\", "\\\"", ",", " blank ", "é,\"日本\"", "'"]
    write_csv(spark.createDataFrame([(i, text, "end") for i, text in enumerate(texts)], "n int, text string, last string"), f"{tmp_root}/t")
    table = spark.createDataFrame([], "n int, text string, last string").schema
    assert sorted(map(tuple, read_feed_csv(spark, f"{tmp_root}/t", table).collect())) == [(i, text, "end") for i, text in enumerate(texts)]

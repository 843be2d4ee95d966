"""CSV and stored-table round trips."""

from __future__ import annotations

import os

import pytest

from churnflow.sources.compare import row_digest, same_rows
from churnflow.sources.csvio import read_csv_table, write_csv_table
from churnflow.sources.store import land_tables, read_table, write_table

# Made-up review texts with the characters that break naive CSV handling.
TRICKY = [
    ("r1", None, 5),
    ("r2", "", 4),
    ("r3", "  spaces kept  ", 3),
    ("r4", 'said "fine", then left', 2),
    ("r5", "first line\nsecond line", 1),
    ("r6", "windows\r\nbreak", 5),
    ("r7", "emoji \U0001F600 and é", None),
    ("r8", "back\\slash", 4),
    ("r8", "back\\slash", 4),
]


def test_csv_round_trip_keeps_every_value(spark, scratch):
    df = spark.createDataFrame(TRICKY, "review_id string, message string, score int").repartition(3)
    path = os.path.join(scratch, "reviews")
    write_csv_table(df, path)
    back = read_csv_table(spark, path, "review_id string, message string, score int")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(TRICKY, key=str)


def test_quoted_multiline_csv_is_two_records(spark, scratch):
    path = os.path.join(scratch, "q.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('order_id,review_score,message\no01,5,"first line\nsecond line"\n'
                 'o02,3,"said ""fine"", then left"\n')
    rows = read_csv_table(spark, path, "order_id string, review_score int, message string").collect()
    assert [tuple(r) for r in sorted(rows)] == [
        ("o01", 5, "first line\nsecond line"), ("o02", 3, 'said "fine", then left')]


@pytest.mark.parametrize("text", [
    "customer_id,order_id,score\nc1,o1,3\n",       # columns in another order
    "order_id,customer_id,score\no1,c1,three\n",   # not a number
])
def test_csv_that_does_not_fit_its_schema_fails(spark, scratch, text):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    with pytest.raises(Exception):
        read_csv_table(spark, path, "order_id string, customer_id string, score int").collect()


def test_overwrite_replaces_instead_of_adding(spark, scratch):
    df = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    path = os.path.join(scratch, "t")
    assert write_table(df, path) == 3
    assert write_table(df, path) == 3
    assert read_table(spark, path).count() == 3


def test_land_tables_reports_rows(spark, scratch):
    a = spark.createDataFrame([(1,), (1,)], "x int")
    b = spark.createDataFrame([("z",)], "y string")
    counts = {r.table_name: r.row_count for r in land_tables(spark, {"a": a, "b": b}, scratch).collect()}
    assert counts == {"a": 2, "b": 1}


def test_same_rows_counts_repeats_and_compares_short_digests(spark):
    schema = "review_id string, message string, score int"
    table = lambda rows: spark.createDataFrame(rows, schema)
    all_rows = table(TRICKY)
    assert same_rows(all_rows, table(TRICKY[::-1]))
    assert not same_rows(all_rows, table(TRICKY[:-1]))
    assert not same_rows(table([("a", None, 1)]), table([("a", "", 1)]))
    assert not same_rows(table([("a", "b", None)]), table([("ab", "", None)]))
    assert not same_rows(table([("a", "1:b", 1)]), table([("a1", ":b", 1)]))
    assert {len(r[0]) for r in all_rows.select(row_digest(all_rows)).collect()} == {32}

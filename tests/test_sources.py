"""Readers and writers: exact round trips through CSV, and positional reads of files laid
out as a crawler and a spreadsheet export write them."""

from __future__ import annotations

import csv
import os

import pytest

from playlens.session import scratch_path
from playlens.sources.csv_io import (
    read_catalog_csv,
    read_corpus_lines,
    read_outlet_series,
    read_catalog_files,
    read_review_corpus,
    read_series_csv,
    read_user_reviews_csv,
    write_catalog_files,
    write_corpus_text,
    write_outlet_series,
    write_review_corpus,
    write_user_reviews_csv,
)
from playlens.sources.tables import CATALOG_ROWS, bind_columns, read_table
from tests.conftest import rows_of


def _local(spark, name):
    folder = scratch_path(spark, name).removeprefix("file:")
    os.makedirs(folder)
    return folder


def test_catalog_files_round_trip_on_odd_rows(spark, odd):
    rows = read_table(spark, odd, "catalog_rows")
    folder = scratch_path(spark, "catalog-files")
    write_catalog_files(rows, folder)
    assert rows_of(read_catalog_files(spark, folder)) == rows_of(rows)


def test_catalog_csv_takes_file_numbers_from_names(spark):
    folder = _local(spark, "catalog-csv")
    header = ["", "name", "star", "rating", "platforms", "n_ratings", "genres", "content", "type"]
    # Invented catalog files with a header line, quotes, a newline and an empty cell.
    files = {
        "1.csv": [header, ["0", "Alpha", "45", "9.1", "PC", "1,200", "Action", 'said "wow",\nthen left', "Action"]],
        "12.csv": [header, ["0", "Beta", "", "N/A", "", "5", "Puzzle", "", "Puzzle"]],
    }
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
            csv.writer(f).writerows(lines)
    got = {(r.file_no, r.row_no): r for r in read_catalog_csv(spark, folder).collect()}
    # The header's empty first cell is unquoted, so it reads as null, as pandas writes it.
    assert sorted(got, key=repr) == sorted([(1, None), (1, "0"), (12, None), (12, "0")], key=repr)
    assert got[(1, "0")].content == 'said "wow",\nthen left' and got[(1, "0")].n_ratings == "1,200"
    assert got[(12, "0")].star is None and got[(12, "0")].content is None and got[(12, None)].name == "name"


def test_line_endings_survive_in_text(spark):
    texts = ["a\r\nb", "a\rb", "a\nb", 'say "x"\r\n', "", None]
    corpus = spark.createDataFrame([(1, i, t) for i, t in enumerate(texts)], "file_no int, id bigint, content string")
    folder = scratch_path(spark, "line-endings")
    write_review_corpus(corpus, folder)
    assert rows_of(read_review_corpus(spark, folder)) == rows_of(corpus)


def test_named_row_ends_keep_text_exact(spark):
    folder = _local(spark, "row-ends")
    rows = [["0", "Alpha", "45", "9.1", "PC", "5", "Puzzle", text, "Puzzle"] for text in ("a\r\nb", "a\nb")]
    with open(os.path.join(folder, "3.csv"), "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows(rows)
    got = read_catalog_csv(spark, folder, line_sep="\r\n").collect()
    assert sorted((r.content, r.type) for r in got) == [("a\nb", "Puzzle"), ("a\r\nb", "Puzzle")]


def test_user_review_csv_is_positional(spark):
    folder = _local(spark, "review-csv")
    # Invented reviewers and texts.
    rows = [
        ["ann", "u1", "23", "f", "Here", "good, \"very\"\ngood", "1001", "5", "2020-01-02 03:04:05"],
        ["bob", "u2", "", "m", "There", "", "1002", "", "1577934245000"],
    ]
    with open(os.path.join(folder, "reviews.csv"), "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows(rows)
    got = sorted(tuple(r) for r in read_user_reviews_csv(spark, folder).collect())
    assert got[0][5] == 'good, "very"\ngood' and got[0][6] == "1001"
    assert got[1][2] is None and got[1][7] is None


def test_series_files_are_keyed_by_name(spark):
    folder = _local(spark, "series-csv")
    for name, values in {"hotel.csv": [(1, 110.0), (2, 120.5)], "diner.csv": [(1, 7.0)]}.items():
        with open(os.path.join(folder, name), "w") as f:
            f.writelines(f"{t},{x}\n" for t, x in values)
    got = sorted(tuple(r) for r in read_series_csv(spark, folder, "outlet").collect())
    assert got == [("diner", 1, 7.0), ("hotel", 1, 110.0), ("hotel", 2, 120.5)]


def test_bind_columns_checks_the_count(spark):
    df = spark.createDataFrame([(1, "a")], "_c0 int, _c1 string")
    assert bind_columns(df, ["id", "name"]).columns == ["id", "name"]
    with pytest.raises(ValueError):
        bind_columns(df, ["id"])


def test_declared_schema_matches_the_table(spark, odd):
    assert read_table(spark, odd, "catalog_rows").dtypes == spark.createDataFrame([], CATALOG_ROWS).dtypes


def test_reviews_survive_csv_unchanged(spark, odd):
    schema = read_table(spark, odd, "user_reviews").schema
    # Invented cells with everything that CSV gives a meaning to.
    cells = [None, "", " a ", "a,b", 'say "x"', '"', '""', "back\\slash\\", "\\n", "a\nb", "a\r\nb\r", "\n", "#x", "null", "1.50"]
    rows = [tuple(cells[(i + k) % len(cells)] for k in range(9)) for i in range(len(cells))]
    reviews = spark.createDataFrame(rows + rows[:1], schema).union(read_table(spark, odd, "user_reviews"))
    folder = scratch_path(spark, "reviews")
    write_user_reviews_csv(reviews, folder)
    assert rows_of(read_user_reviews_csv(spark, folder, line_sep="\n")) == rows_of(reviews)


@pytest.mark.parametrize("n", [8, 10])
def test_review_files_need_nine_columns(spark, n):
    folder = _local(spark, "columns")
    with open(os.path.join(folder, "reviews.csv"), "w") as f:
        f.write(",".join("x" * n) + "\n")
    for columns in (["*"], ["user_id"]):
        with pytest.raises(Exception, match="(?i)malformed"):
            read_user_reviews_csv(spark, folder).select(*columns).collect()


def test_corpus_lines_end_at_every_line_ending(spark):
    texts = [(1, "a\nb"), (1, ""), (2, "c\r\nd\re"), (2, None), (2, " \u2028x\x0b "), (2, "f\n")]
    folder = scratch_path(spark, "corpus-text")
    write_corpus_text(spark.createDataFrame(texts, "file_no int, content string"), folder)
    want = [(1, ""), (1, "a"), (1, "b"), (2, "c"), (2, "d"), (2, "e"), (2, " \u2028x\x0b "), (2, "f"), (2, "")]
    assert rows_of(read_corpus_lines(spark, folder)) == sorted(want, key=repr)


def test_outlet_series_come_back_bit_for_bit(spark, odd):
    values = [0.1, 1 / 3, 1e300, 5e-324, -0.0, None, 123456789.123456789]
    sales = spark.createDataFrame([(2**40 + i, i, x) for i, x in enumerate(values)], "outlet_id bigint, t int, x double")
    sales = sales.union(sales.limit(1)).union(read_table(spark, odd, "outlet_sales"))
    folder = scratch_path(spark, "outlet-series")
    write_outlet_series(sales, folder)
    assert sorted(map(repr, map(tuple, read_outlet_series(spark, folder).collect()))) == sorted(map(repr, map(tuple, sales.collect())))

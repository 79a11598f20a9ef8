"""Export readers, CSV dumps and keyed matching on small hand-built tables."""

from __future__ import annotations

import tempfile

from devtrail.operators.keyed import match_rows, union_repositories
from devtrail.sources import export as X


def test_export_round_trip_and_missing_file(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    df = spark.createDataFrame([(1, "P", None, 2.5), (2, "Q", "x", None)], "id BIGINT, project_key STRING, name STRING, v DOUBLE")
    encoded = X.encode_text(df)
    X.write_export(encoded, f"{folder}/t", "project_key")
    back = X.read_export(spark, f"{folder}/t", encoded.columns)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in encoded.collect())
    assert sorted(r["name"] for r in back.collect()) == ["0", "x"]
    empty = X.read_export_or_empty(spark, f"{folder}/absent", ["id", "name"])
    assert empty.count() == 0 and empty.columns == ["id", "name"]
    decoded = X.decode_missing(back, {"name": "string", "id": "bigint"}).collect()
    assert sorted((r["id"], r["name"]) for r in decoded) == [(1, None), (2, "x")]


def test_csv_dump_with_localised_headers(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up reservation rows; the second description spans two lines inside quotes.
    with open(f"{folder}/dump.csv", "w") as f:
        f.write('Reserveringsnummer,Omschrijving,Aantal\n1,"Sprint review",4\n2,"Planning\nsession",""\n')
    df = X.read_csv_dump(spark, folder, {"Reserveringsnummer": "reservation_id", "Omschrijving": "description"})
    rows = sorted(tuple(r) for r in df.collect())
    assert df.columns == ["reservation_id", "description", "Aantal"]
    assert rows == [("1", "Sprint review", "4"), ("2", "Planning\nsession", None)]


def test_match_rows_treats_null_as_equal(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id INT, name STRING")
    probes = spark.createDataFrame([(None,), ("c",)], "name STRING")
    assert sorted(r["id"] for r in match_rows(df, probes, ["name"], "semi").collect()) == [2, 3]
    assert [r["id"] for r in match_rows(df, probes, ["name"], "anti").collect()] == [1]


def test_union_fills_missing_columns(spark):
    a = spark.createDataFrame([("r1", 1)], "repo_name STRING, size BIGINT")
    b = spark.createDataFrame([("r2", "x")], "repo_name STRING, branch STRING")
    rows = sorted(tuple(r) for r in union_repositories([a, b]).collect())
    assert rows == [("r1", 1, None), ("r2", None, "x")]

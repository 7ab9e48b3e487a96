"""Round trips through the file, document and table sinks and sources."""

from __future__ import annotations

import tempfile

import pytest

from stellate.sinks import files as file_sinks
from stellate.sources import files

LOC_DDL = (
    "location_id BIGINT, street_address STRING, postal_code STRING, city STRING, "
    "state_province STRING, country_id STRING"
)
# Invented addresses covering commas, quotes, empty text, NULLs and leading zeros.
LOC_ROWS = [
    (1, "Suite 12, 845 Elm Way", "00501", "Springs", None, "US"),
    (2, 'The "Old" Mill', "K1A 0B1", "OTTAWA", "", "ca"),
    (3, None, None, "Lyon", "Rhône", "FR"),
    (4, "x" * 45, "12345", "Kyoto", "京都", "ZZ"),
]


def _tmp():
    return tempfile.mkdtemp(prefix="stellate-test-")


def _namespace(spark) -> str:
    folder = _tmp()
    name = "keyed_" + folder.rsplit("-", 1)[-1].replace("_", "").lower()
    spark.sql(f"CREATE DATABASE {name} LOCATION '{folder}/db'")
    return name


def test_csv_round_trip_keeps_values(spark):
    df = spark.createDataFrame(LOC_ROWS, LOC_DDL)
    path = file_sinks.write_csv(df, f"{_tmp()}/loc")
    back = files.csv_scan(spark, path, LOC_DDL)
    assert sorted(back.collect()) == sorted(df.collect())


def test_json_arrays_round_trip(spark):
    df = spark.createDataFrame(LOC_ROWS, LOC_DDL)
    path = file_sinks.write_json_arrays(df.coalesce(1), f"{_tmp()}/loc", rows_per_file=3)
    back = files.json_array_scan(spark, path, LOC_DDL)
    assert sorted(back.collect()) == sorted(df.collect())
    text = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True).collect()
    assert len(text) == 2 and all(t.value.lstrip().startswith("[") for t in text)
    assert sorted(t.value.count('"location_id"') for t in text) == [1, 3]


def test_inference_keeps_written_number_kinds(spark):
    from stellate.streaming.schema_store import infer_json_schema

    folder = _tmp()
    # Invented documents: money written with and without cents, a whole count.
    with open(f"{folder}/a.json", "w") as fh:
        fh.write('[{"money": 16961.00, "count": 3, "name": "x"}, {"money": 10.0, "count": 4, "name": null}]')
    texts = spark.read.text(folder, wholetext=True)
    types = {f.name: f.dataType.simpleString() for f in infer_json_schema(texts).fields}
    assert types == {"money": "double", "count": "bigint", "name": "string"}
    exact = {f.name: f.dataType.simpleString() for f in infer_json_schema(texts, exact_decimals=True).fields}
    assert exact["money"].startswith("decimal") and exact["count"] == "bigint"
    rows = sorted(files.json_array_scan(spark, folder).collect(), key=lambda r: r["count"])
    assert [float(r["money"]) for r in rows] == [16961.0, 10.0]

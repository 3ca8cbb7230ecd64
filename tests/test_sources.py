"""Readers and writers: CSV sheet exports, schema conformance, appends and the table store."""

import csv

import pytest
from pyspark.sql import functions as F

from tatami.operators.cleaning import clean_wide_log
from tatami.schemas import CLASS_CATALOG
from tatami.sources.store import TableStore, part_of
from tatami.sources.tables import append_table, conform_schema, read_wide_log
from tests.fixtures import LOG_ROWS, RAW_HEADER, raw_log


def test_csv_export_reads_like_the_table(spark, scratch):
    # A made-up note with a comma, quotes and a line break, as a sheet exports it.
    rows = [list(r) for r in LOG_ROWS]
    rows[3][RAW_HEADER.index("Notes")] = 'sore, "tired"\nnext day fine'
    with open(f"{scratch}/log.csv", "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f)
        writer.writerow(RAW_HEADER)
        writer.writerows(rows)
    from_csv = clean_wide_log(read_wide_log(spark, f"{scratch}/log.csv", fmt="csv"))
    from_table = clean_wide_log(raw_log(spark, [tuple(r) for r in rows]))
    assert sorted(map(tuple, from_csv.collect())) == sorted(map(tuple, from_table.collect()))


def test_conform_schema_casts_orders_and_names_missing(spark):
    df = spark.createDataFrame([("Open Mat", "3", "Gi", "60", "North")], "name string, id string, type string, "
                               "duration string, location string")
    conformed = conform_schema(df, CLASS_CATALOG)
    assert conformed.columns == [f.name for f in CLASS_CATALOG.fields]
    assert dict(conformed.dtypes)["duration"] == "int" and conformed.first()["created_at"] is None
    with pytest.raises(ValueError, match="location"):
        conform_schema(df.drop("location"), CLASS_CATALOG)


def test_append_stores_each_batch_once(spark, scratch):
    df = spark.range(3).withColumn("x", F.lit("a"))
    for batch in (1, 2, 2):
        append_table(df, f"{scratch}/t", batch)
    assert sorted(r.batch_id for r in spark.read.parquet(f"{scratch}/t").collect()) == [1] * 3 + [2] * 3


def test_store_publishes_tables_together(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    assert store.tables() == {}
    v1 = store.replace({"a": spark.range(2), "b": spark.range(3)})
    v2 = store.replace({"a": spark.range(5)})
    assert (v1, v2) == (1, 2)
    assert store.read("a").count() == 5 and store.read("b").count() == 3


def test_a_reader_of_several_tables_keeps_to_one_run(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.replace({"a": spark.range(1), "b": spark.range(1)})
    reader = store.snapshot()
    first = reader.read("a").count()
    store.replace({"a": spark.range(5), "b": spark.range(5)})
    assert (first, reader.read("b").count(), store.read("b").count()) == (1, 1, 5)


def test_a_stopped_run_leaves_the_old_tables(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.replace({"a": spark.range(2), "b": spark.range(2)})
    broken = spark.range(3).select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.replace({"a": spark.range(9), "b": broken})
    assert store.read("a").count() == 2 and store.read("b").count() == 2
    assert store.replace({"a": spark.range(3)}) == 2


def test_loading_one_member_writes_only_their_part(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    rows = spark.range(200).select((F.col("id") % 50).alias("member_id"), "id")
    store.replace({"facts": rows}, by_member=("facts",))
    before = store.tables()["facts"].folders
    (part,) = spark.createDataFrame([(7,)], "member_id long").select(part_of()).first()
    mine = store.read("facts", [part])
    store.replace({"facts": mine.where("member_id <> 7")}, by_member=("facts",), parts=[part])
    after = store.tables()["facts"].folders
    assert len(before) > 5 and {p for p in before if before[p] != after[p]} == {part}
    assert sorted(map(tuple, store.read("facts").collect())) == sorted(map(tuple, rows.where("member_id <> 7").collect()))
    store.replace({"facts": rows.limit(0)}, by_member=("facts",))
    assert store.read("facts").count() == 0 and store.read("facts").columns == ["member_id", "id"]

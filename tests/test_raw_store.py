from pyspark.sql import functions as F

from cabcast.session import new_run_dir
from cabcast.sources import raw_store
from cabcast.sources.store import Warehouse

LINES = "source_file string, line_number long, line string"
FILES = "file_name string, table_name string, loaded_at timestamp_ntz"


def _line(station, name="x"):
    return "|".join([station, name, *["v"] * 198])


def _lines(spark, **files):
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(["header", *lines])]
    return spark.createDataFrame(rows, LINES)


def _stored(wh):
    return sorted((r.source_file, r.station) for r in raw_store.raw_weather(wh).collect())


def test_files_that_the_ledger_lacks_or_that_have_grown_are_loaded(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-raw"))
    files = spark.createDataFrame([("a", "hourly_lga", None)], FILES)
    raw_store.load_weather(wh, _lines(spark, a=[_line("1")], unlisted=[_line("2")]), files)
    assert _stored(wh) == [("a", "1"), ("unlisted", "2")]
    grown = _lines(spark, a=[_line("1"), _line("3"), "short|line"], unlisted=[_line("2")])
    raw_store.load_weather(wh, grown, files)
    assert _stored(wh) == [("a", "1"), ("a", "3"), ("unlisted", "2")]
    assert raw_store.weather_quarantine(wh).count() == 1
    raw_store.load_weather(wh, grown, files)  # nothing new
    ledger = spark.read.parquet(wh.path(f"{raw_store.WEATHER}__loaded_files"))
    assert ledger.count() == 3
    assert ledger.where(F.col("loaded_at").isNotNull()).count() == 0


def test_a_long_quoted_field_is_split(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-raw"))
    long_name = "n|" * 50_000
    raw_store.load_weather(wh, _lines(spark, a=[_line("1", f'"{long_name}"')]), spark.createDataFrame([], FILES))
    assert raw_store.raw_weather(wh).first().station_name == long_name


def test_rows_are_moved_only_if_their_files_are_scattered(spark, monkeypatch):
    moved = []
    store = raw_store.store_rows
    monkeypatch.setattr(raw_store, "store_rows", lambda wh, name, rows, together: moved.append(not together) or store(wh, name, rows, together))
    names = [f"f{i:02d}" for i in range(40)]
    rows = [(name, n, "header" if n == 1 else _line(str(n))) for name in names for n in range(1, 12)]
    for order, expected in ((rows, False), (sorted(rows, key=lambda r: r[1]), True)):
        wh = Warehouse(spark, new_run_dir(spark, "test-raw"))
        landed = spark.createDataFrame(spark.sparkContext.parallelize(order, 8), LINES)
        raw_store.load_weather(wh, landed, spark.createDataFrame([], FILES))
        assert _stored(wh) == sorted((f, str(n)) for f in names for n in range(2, 12))
        assert moved.pop() is expected

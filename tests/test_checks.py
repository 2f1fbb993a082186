import datetime as dt

from pyspark.sql import functions as F

from cabcast.functions.time import add_hours, trunc_month
from cabcast.operators import checks, tables
from cabcast.plans import quality


def test_row_checks_find_planted_violations(spark):
    df = spark.createDataFrame([(1, 5.0, "a"), (1, -1.0, None), (None, None, "b"), (7, 130.0, "c")], "k long, v double, s string")
    assert checks.check_not_null(df, "k").count() == 1
    assert [r.k for r in checks.check_unique(df, "k").collect()] == [1]
    assert {r.k for r in checks.check_accepted_values(df, "k", [1, 2]).collect()} == {7}
    assert checks.check_expression(df, ">= 0", col="v").count() == 1
    assert checks.check_accepted_range(df, "v", -30, 120).count() == 1
    assert checks.check_accepted_range(spark.createDataFrame([(-1,), (11,)], "id int"), "id", -1, 11).count() == 0
    parent = spark.createDataFrame([(1,)], "id long")
    assert {r.k for r in checks.check_relationships(df, "k", parent, "id").collect()} == {7}
    assert checks.check_unique_combination(df.select("k"), ["k"]).count() == 1


def test_grouped_checks(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", None), (None, 3), (None, 3)], "g string, v int")
    assert [r.g for r in checks.check_at_least_one(df, "v", by=["g"]).collect()] == ["b"]
    assert {r.g for r in checks.check_not_constant(df, "v", by=["g"]).collect()} == {"a", None}
    share = checks.check_not_null_proportion(df, "v", 0.95, by=["g"]).collect()
    assert {r.g for r in share} == {"a", "b"}


def test_sequence_gaps_across_buckets(spark):
    hours = [dt.datetime(2025, 9, 30, 22), dt.datetime(2025, 9, 30, 23), dt.datetime(2025, 10, 1, 0),
             dt.datetime(2025, 10, 1, 0), dt.datetime(2025, 10, 1, 3)]
    df = spark.createDataFrame([("S", h) for h in hours], "station_id string, h timestamp_ntz")
    for bucket in (None, trunc_month(F.col("h"))):
        bad = checks.check_sequential_values(
            df, "h", step=lambda p: add_hours(p, 1), by=["station_id"], bucket=bucket, previous_name="previous_hour"
        ).orderBy("h").collect()
        assert [(r.h, r.previous_hour) for r in bad] == [
            (dt.datetime(2025, 10, 1, 0), dt.datetime(2025, 10, 1, 0)),
            (dt.datetime(2025, 10, 1, 3), dt.datetime(2025, 10, 1, 0)),
        ]


def test_exclusive_ranges(spark):
    df = spark.createDataFrame([("a", 1, 5), ("b", 5, 9), ("c", 8, 12), ("d", 20, 20)], "f string, lo int, hi int")
    bad = {r.f for r in checks.check_exclusive_ranges(df, "lo", "hi", key=["f"]).collect()}
    assert bad == {"b", "d"}


def test_rowcount_and_equality_checks(spark):
    a = spark.createDataFrame([("x",), ("x",), ("y",)], "g string")
    b = spark.createDataFrame([("x",), ("z",)], "g string")
    eq = {r.g: r.diff_count for r in checks.check_equal_rowcount(a, b, ["g"]).collect()}
    assert eq == {"x": 1, "y": 0, "z": 0}
    fr = {r.g: r.row_count_delta for r in checks.check_fewer_rows_than(a, b, ["g"]).collect()}
    assert fr == {"x": 1, "y": 0, "z": 0}
    card = {(r.which_side, r.value, r.n_records) for r in checks.check_cardinality_equality(a, "g", b, "g").collect()}
    assert card == {("a_only", "x", 2), ("a_only", "y", 1), ("b_only", "x", 1), ("b_only", "z", 1)}
    f1 = spark.createDataFrame([("1", 1.00001), (None, 2.0)], "id string, v double")
    f2 = spark.createDataFrame([("1", 1.00002), (None, 2.0)], "id string, v double")
    assert checks.check_equality(f1, f2, precision=4).count() == 0
    assert checks.check_equality(f1, f2, precision=8).count() == 2


def test_missing_days(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 12, 8),), (dt.datetime(2025, 12, 10),)], "d timestamp_ntz")
    assert [r[0] for r in checks.check_missing_days(df, "d").collect()] == [dt.date(2025, 12, 9)]
    assert checks.check_missing_days(df.limit(0), "d").count() == 0


def test_table_utilities(spark):
    spine = tables.date_spine(spark, "day", dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 10))
    assert spine.count() == 9
    assert [r[0] for r in tables.generate_series(spark, 3).collect()] == [1, 2, 3]
    df = spark.createDataFrame([("S", "red"), ("S", "blue"), ("M", "red")], "size string, color string")
    piv = {r.size: (r.red, r.blue) for r in tables.pivot_values(df, ["size"], "color", ["red", "blue"]).collect()}
    assert piv == {"S": (1, 1), "M": (1, 0)}
    u = tables.unpivot(spark.createDataFrame([(1, "a", None)], "id int, x string, y string"), ["id"])
    assert u.count() == 2 and u.where("value is null").count() == 1
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([(2, 5)], "id int, num int")
    un = tables.union_relations({"a": a, "b": b}).orderBy("id").collect()
    assert [(r.id, r.name, r.num, r._dbt_source_relation) for r in un] == [(1, "x", None, "a"), (2, None, 5, "b")]
    vals = tables.column_values(spark.createDataFrame([("g",)] * 3 + [("a",), (None,), (None,)], "v string"), "v").collect()
    assert [(r.value, r.value_rank) for r in vals] == [("g", 1), (None, 2), ("a", 3)]
    h = spark.createDataFrame([(-1.0,), (5.0,), (99.99,), (100.0,), (None,)], "x double")
    hist = {r.bucket: (r.lower_bound, r.upper_bound) for r in tables.width_bucket_histogram(h, "x", 0, 100, 20).collect()}
    assert hist == {0: (None, 0.0), 2: (5.0, 10.0), 20: (95.0, 100.0), 21: (100.0, None)}
    d = spark.createDataFrame([(1, 1, "x"), (1, 2, "y"), (None, 3, "z"), (None, 1, "w")], "k int, v int, s string")
    kept = {(r.k, r.v) for r in tables.deduplicate(d, ["k"], tables.greatest_first(["v"])).collect()}
    assert kept == {(1, 2), (None, 3)}


def test_report_thresholds_and_prefilter(spark):
    from cabcast.plans.quality import Check, failure_counts

    df = spark.createDataFrame([(1,), (2,), (3,)], "v int")
    suite = [
        Check("strict", df),
        Check("lenient", df, warn_after=1, error_after=5),
        Check.on("filtered", df, lambda rows: rows, where="v > 5"),
    ]
    got = {r.check_name: (r.failures, r.status) for r in failure_counts(suite).collect()}
    assert got == {"strict": (3, "fail"), "lenient": (3, "warn"), "filtered": (0, "pass")}


def test_union_by_pattern(spark):
    spark.createDataFrame([(1, "a")], "id int, e string").createOrReplaceTempView("events_shard_1")
    spark.createDataFrame([(2, "b")], "id int, e string").createOrReplaceTempView("events_shard_2")
    spark.createDataFrame([(3, "c")], "id int, e string").createOrReplaceTempView("other_events")
    u = tables.union_by_pattern(spark, "events_shard_%")
    assert sorted((r.id, r._dbt_source_relation) for r in u.collect()) == [(1, "events_shard_1"), (2, "events_shard_2")]


def test_a_condition_filters_the_rows_that_a_check_sees(spark):
    rows = spark.createDataFrame([(1, "old"), (1, "new"), (2, "new")], "v int, kind string")
    from cabcast.plans.quality import Check

    unique = lambda df: checks.check_unique(df, "v")
    assert Check.on("all", rows, unique).violations.count() == 1
    assert Check.on("new", rows, unique, where="kind = 'new'").violations.count() == 0


def test_spines_of_every_period(spark):
    spine = lambda part, start, end: [r[0] for r in tables.date_spine(spark, part, start, end).collect()]
    day = dt.datetime
    assert spine("week", day(2026, 1, 5), day(2026, 1, 19)) == [day(2026, 1, 5), day(2026, 1, 12)]
    assert spine("month", day(2026, 1, 31), day(2026, 3, 31)) == [day(2026, 1, 31), day(2026, 2, 28)]
    assert spine("quarter", day(2025, 10, 1), day(2026, 4, 2)) == [day(2025, 10, 1), day(2026, 1, 1), day(2026, 4, 1)]
    assert spine("year", day(2024, 2, 29), day(2026, 1, 1)) == [day(2024, 2, 29), day(2025, 2, 28)]
    assert spine("minute", day(2026, 1, 1, 23, 58), day(2026, 1, 2, 0, 0, 30))[-1] == day(2026, 1, 2)
    assert spine("second", day(2026, 1, 1), day(2026, 1, 1, 0, 0, 3)) == [day(2026, 1, 1, 0, 0, s) for s in range(3)]
    assert spine("hour", day(2026, 1, 2), day(2026, 1, 1)) == spine("month", day(2026, 3, 1), day(2026, 1, 1)) == []


def test_pivot_by_comparison_and_of_distinct_values(spark):
    df = spark.createDataFrame([("a", 1, 7), ("a", 5, 7), ("a", 5, 8), ("b", None, 7), ("b", 9, None)], "g string, x int, y int")
    reach = tables.pivot_values(df, ["g"], "x", [1, 5], agg="count", then_value=F.col("y"), else_value=None, cmp="<=", distinct=True)
    assert sorted(map(tuple, reach.collect())) == [("a", 1, 2), ("b", 0, 0)]
    named = tables.pivot_values(df, ["g"], "g", ["A%"], cmp="ilike", names=["starts_with_a"])
    assert sorted(map(tuple, named.collect())) == [("a", 3), ("b", 0)]


def test_union_with_other_types_and_a_condition(spark):
    a = spark.createDataFrame([(1, "5"), (2, "6")], "id int, X string")
    b = spark.createDataFrame([(2, 7), (3, 8)], "id int, x int")
    un = tables.union_relations({"a": a, "b": b}, column_override={"x": "double", "absent": "int"}, where="id > 1")
    assert un.schema["x"].dataType.simpleString() == "double"
    assert sorted(map(tuple, un.collect())) == [(2, 6.0, "a"), (2, 7.0, "b"), (3, 8.0, "b")]


def test_values_by_another_order_and_by_default(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 9), (None, 5)], "v string, x int")
    found = lambda **how: [(r.value, r.n_records) for r in tables.column_values(df, "v", **how).orderBy("value_rank").collect()]
    assert found(order_by=F.max("x")) == [("b", 1), (None, 1), ("a", 2)]
    assert found(where="x < 9", default=["z"]) == [("a", 2), (None, 1)]
    assert found(where="x > 9", default=["z", "y"], max_records=1) == [("z", 0)]
    assert found(where="x > 9") == []


def test_row_checks_of_a_table_are_counted_together(spark):
    df = spark.createDataFrame([(1, 5.0), (None, -1.0), (None, None)], "k int, v double")
    suite = [
        quality.Check.of_rows("k", df, F.col("k").isNull()), quality.Check.of_rows("v", df, F.col("v") < 0, error_after=1, warn_after=0),
        quality.Check("unique", checks.check_unique(df, "k")), quality.Check.of_rows("none", df.limit(0), F.col("k").isNull()),
    ]
    report = quality.failure_counts(suite)
    assert sorted(map(tuple, report.collect())) == [("k", 2, "fail"), ("none", 0, "pass"), ("unique", 0, "pass"), ("v", 1, "warn")]


def test_only_rows_with_repeated_keys_are_compared(spark, monkeypatch):
    rows = [(str(i), i) for i in range(50)] + [("7", 99), (None, 1), (None, 2), ("8", None), ("9", 9)]
    d = spark.createDataFrame(rows, "k string, v int")
    compared = []
    whole = tables.deduplicate
    monkeypatch.setattr(tables, "deduplicate", lambda df, *how: compared.append(df.count()) or whole(df, *how))
    order = tables.greatest_first(["v"])
    kept = tables.deduplicate_few(d, ["k"], order)
    assert sorted(kept.collect(), key=str) == sorted(whole(d, ["k"], order).collect(), key=str)
    assert compared == [8]
    monkeypatch.setattr(tables, "MAX_REPEATED_KEYS", 3)
    assert tables.deduplicate_few(d, ["k"], order).count() == 51
    assert compared == [8, len(rows)]


def test_many_relations_are_united_in_groups(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_UNITED", 3)
    named = {f"t{i}": spark.range(i, i + 2).withColumn(f"c{i % 2}", F.lit(i)) for i in range(11)}
    out = tables.union_relations(named)
    assert sorted((r.id, r.c0, r.c1, r[3]) for r in out.where("c0 is not null").collect()) == sorted(
        (n, i, None, f"t{i}") for i in range(0, 11, 2) for n in (i, i + 1)
    )
    assert out.count() == 22
    assert out._jdf.queryExecution().analyzed().collectLeaves().size() <= 3


def test_repeated_values_are_found_in_a_first_pass(spark):
    d = spark.createDataFrame([(str(i),) for i in range(50)] + [("7",), ("7",), (None,), (None,)], "k string")
    assert [tuple(r) for r in checks.check_unique(d, "k", few_repeats=True).collect()] == [("7", 3)]
    assert checks.check_unique(d.limit(50), "k", few_repeats=True).isEmpty()

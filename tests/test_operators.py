"""Cleaning, profiling and quality operators on small tables built in the test."""

from pyspark.sql import functions as F

from starmart.operators import clean, profile, quality


def test_rename_swaps_in_one_step(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    out = clean.rename_columns(df, {"a": "b", "b": "a", "absent": "x"})
    assert out.columns == ["b", "a"] and tuple(out.first()) == (1, 2)


def test_drop_null_any_nan_versus_text(spark):
    df = spark.createDataFrame(
        [(float("nan"), "x"), (1.0, "NaN"), (2.0, ""), (None, "y"), (3.0, None)], "d double, s string"
    )
    kept = clean.drop_null_any(df, ["d", "s"]).collect()
    assert sorted((r["d"], r["s"]) for r in kept) == [(1.0, "NaN"), (2.0, "")]


def test_drop_null_all(spark):
    df = spark.createDataFrame([(None, None), (float("nan"), None), (1.0, None)], "d double, s string")
    assert clean.drop_null_all(df, ["d", "s"]).count() == 1


def test_dedup_by_key_groups_null_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "d")], "k int, v string")
    out = sorted((r["k"] if r["k"] is not None else -1, r["v"]) for r in clean.dedup_by_key(df, ["k"]).collect())
    assert out == [(-1, "d"), (1, "b")]


def test_filter_year_is_a_range(spark):
    df = spark.createDataFrame([("2012-12-31",), ("2013-01-01",), ("2013-12-31",), ("2014-01-01",)], "d string")
    df = df.select(F.to_date("d").alias("d"))
    assert clean.filter_year(df, "d", 2013).count() == 2


def test_missing_profile_counts_nan_only_in_floats(spark):
    df = spark.createDataFrame(
        [(float("nan"), "NaN"), (None, ""), (1.0, None), (2.0, "x")], "d double, s string"
    )
    rows = {r["column_name"]: r for r in profile.missing_profile(df, "t").collect()}
    assert rows["d"]["missing_count"] == 2 and rows["d"]["missing_pct"] == 50.0
    assert rows["s"]["missing_count"] == 1 and rows["s"]["row_count"] == 4


def test_missing_profile_of_empty_table(spark):
    df = spark.createDataFrame([], "d double, s string")
    rows = profile.missing_profile(df, "t").collect()
    assert len(rows) == 2 and all(r["missing_count"] == 0 and r["missing_pct"] is None for r in rows)


def test_missing_report_and_sparse(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), (None, None), (1.0, 4), (2.0, 5)], "a double, b int")
    prof = profile.missing_profile(df, "t")
    assert {r["column_name"] for r in profile.missing_report(prof).collect()} == {"a", "b"}
    assert [r["column_name"] for r in profile.sparse_columns(prof, 50).collect()] == ["a"]
    assert [r["column_name"] for r in profile.sparse_columns(prof, 60).collect()] == []
    assert profile.drop_sparse_columns(df, 50).columns == ["b"]


def test_check_non_empty(spark):
    empty = spark.createDataFrame([], "a int")
    row = quality.check_non_empty(empty, "t").first()
    assert row["row_count"] == 0 and row["passed"] is False
    try:
        quality.require_passed(quality.check_non_empty(empty, "t"))
    except quality.EmptyTableError:
        pass
    else:
        raise AssertionError("an empty table must fail the check")


def test_key_audit(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, j string")
    row = quality.key_audit("t", df, ["k", "j"]).first()
    assert (row["rows"], row["null_key_rows"], row["distinct_keys"], row["surplus_rows"]) == (4, 1, 2, 1)
    assert row["unique"] is False and row["key_columns"] == "k, j"


def test_step_audit_chains_steps(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "v int")
    steps = [("small", F.col("v") < 5), ("even", F.col("v") % 2 == 0)]
    rows = quality.step_audit("t", df, steps).orderBy("step_no").collect()
    assert [(r["step"], r["rows_before"], r["rows_after"]) for r in rows] == [("small", 10, 5), ("even", 5, 3)]


def test_step_audit_counts_keys_of_rows_that_pass(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (2, None), (2, None), (3, "c"), (9, "z")], "v int, k string")
    audit = quality.step_audit("t", df, [("small", F.col("v") < 5)], ("one each", ["k"]))
    assert [tuple(r) for r in audit.collect()] == [("t", 1, "small", 7, 5), ("t", 2, "one each", 5, 3)]
    empty = quality.step_audit("t", df.limit(0), [("small", F.col("v") < 5)], ("one each", ["k"]))
    assert [tuple(r)[3:] for r in empty.collect()] == [(0, 0), (0, 0)]


def test_latest_rows_puts_nulls_last(spark):
    df = spark.createDataFrame([(None,), (3,), (1,), (2,)], "v int")
    assert [r["v"] for r in profile.latest_rows(df, "v", 3).collect()] == [3, 2, 1]


def test_describe_schema(spark):
    df = spark.createDataFrame([(1.0, "x")], "a double, b string")
    rows = profile.describe_schema(spark, {"t": df}).collect()
    assert [(r["position"], r["column_name"], r["data_type"]) for r in rows] == [(1, "a", "double"), (2, "b", "string")]


def test_projection_operators(spark):
    df = spark.createDataFrame([(1.9, -1.9, "x")], "a double, b double, `c d` string")
    assert clean.select_columns(df, ["c d", "a"]).columns == ["c d", "a"]
    assert clean.drop_columns(df, ["a", "missing"]).columns == ["b", "c d"]
    out = clean.cast_integers(df, ["a", "b"]).first()
    assert (out["a"], out["b"]) == (1, -1)
    derived = clean.derive_columns(df, {"a": F.col("a") * 2, "e": F.lit(1)})
    assert derived.columns == ["a", "b", "c d", "e"] and derived.first()["a"] == 3.8


def test_filters_and_distinct(spark):
    df = spark.createDataFrame([("US", 1), ("us", 2), (None, 3), ("US", 1)], "c string, v int")
    assert clean.filter_equals(df, "c", "US").count() == 2
    assert clean.filter_is_null(df, "c").count() == 1
    assert clean.distinct_values(df, ["c"]).count() == 3
    assert profile.null_key_count(df, "c") == 1 and profile.row_count(df) == 4


def test_check_tables_stacks_reports(spark):
    a = spark.createDataFrame([(1,)], "v int")
    b = spark.createDataFrame([], "v int")
    rows = {r["table_name"]: r["passed"] for r in quality.check_tables({"a": a, "b": b}).collect()}
    assert rows == {"a": True, "b": False}

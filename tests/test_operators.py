"""Relational operators on small hand-made frames."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from readership.operators import (
    agg_collect_sorted,
    agg_count,
    filter_array_overlap,
    filter_ignore_case,
    filter_not_in,
    filter_present,
    filter_token_list,
    filter_year,
    join_anti,
    join_array_key,
    join_lookup,
    join_self_lookup,
    join_sql,
    limit_rows,
    project_cast,
    project_columns,
    project_nested,
    relational,
)


def test_project_cast_is_lenient_and_case_insensitive(spark, ansi):
    df = spark.createDataFrame(
        [(Decimal(5), "x"), (Decimal(2**40), "y"), (None, "z")], "ACCOUNT_ID decimal(38,0), Name string"
    )
    schema = StructType([StructField("acct_id", IntegerType()), StructField("name", StringType())])
    got = [tuple(r) for r in project_cast(df, schema, {"acct_id": "account_id"}).collect()]
    assert got == [(5, "x"), (None, "y"), (None, "z")]


def test_project_columns_and_nested(spark):
    df = spark.createDataFrame([(1, (2, "a"), [(3,), (4,)])], "id int, s struct<x:int,y:string>, a array<struct<z:int>>")
    out = project_columns(df, {"id": "key"}, drop=["missing"])
    assert out.columns == ["key", "s", "a"]
    nested = project_nested(df, {"sx": "s.x", "zs": "a.z"}).select("sx", "zs").collect()[0]
    assert (nested.sx, nested.zs) == (2, [3, 4])


def test_filters_and_their_null_handling(spark):
    # Made-up rows mixing return codes, data types, product lists and years.
    df = spark.createDataFrame(
        [("301", "Journal", "", "x,prod", ["a"], "2021"), ("0301", "journal ", None, None, None, " 2021 "),
         (None, "JOURNAL", "v", "{PROD}", ["b", None], "x")],
        "code string, dt string, v string, products string, arr array<string>, year string",
    )
    assert [r.code for r in filter_not_in(df, "code", [301, 404]).collect()] == ["0301"]
    assert filter_present(df, "v").count() == 2 and filter_present(df, "v", allow_empty=False).count() == 1
    assert filter_ignore_case(df, "dt", "journal").count() == 2
    assert filter_token_list(df, 3, "PROD").count() == 1
    assert filter_token_list(df, 3, "PROD", strip="{}").count() == 2
    assert filter_array_overlap(df, "arr", ["a", "c"]).count() == 1
    assert filter_year(df, "year", 2021).count() == 2


def test_anti_join_keeps_null_keys(spark):
    left = spark.createDataFrame([(1, "Clinics", "1"), (2, "Seminars", "1"), (3, "Clinics", None)], "id int, f string, issn string")
    right = spark.createDataFrame([("Clinics", "1")], "f string, issn string")
    assert sorted(r.id for r in join_anti(left, right, ["f", "issn"]).collect()) == [2, 3]


def test_array_key_and_self_lookup_joins(spark):
    docs = spark.createDataFrame(
        [(1, "S1", [2, 2, 3, 9]), (2, "S2", [1]), (3, None, None)], "eid bigint, src string, refs array<bigint>"
    )
    links = join_self_lookup(docs, "refs", "eid", carry=["eid"], lookup={"cited_src": "src"}, link_name="cited")
    assert sorted((r.eid, r.cited, r.cited_src) for r in links.collect() if r.cited_src) == [(1, 2, "S2"), (1, 2, "S2"), (2, 1, "S1")]
    assert links.count() == 4
    dims = spark.createDataFrame([(2, "two"), (3, "three")], "cited bigint, label string")
    joined = join_array_key(docs, "refs", dims, "cited")
    assert sorted(r.label for r in joined.collect()) == ["three", "two", "two"]


def test_sql_with_bound_parameter(spark):
    reads = spark.createDataFrame([(1, "fc", "DE"), (1, "fc", "FR"), (2, "fc", "DE")], "account_id bigint, content string, country string")
    accounts = spark.createDataFrame([(1, -866), (2, 7)], "account_id bigint, sis_hq bigint")
    got = join_sql(
        spark,
        "SELECT a.sis_hq, count(DISTINCT r.country) AS n FROM {r} r JOIN {a} a "
        "ON r.account_id = a.account_id AND a.sis_hq = :hq GROUP BY a.sis_hq",
        {"hq": -866},
        r=reads,
        a=accounts,
    ).collect()
    assert [tuple(x) for x in got] == [(-866, 2)]


def test_aggregates_and_limits(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", None), ("a", 2)], "k string, v int")
    assert {r.k: r.v for r in agg_collect_sorted(df, ["k"], "v").collect()} == {"a": [1, 2, 3], "b": []}
    assert {r.k: r["count"] for r in agg_count(df, ["k"]).collect()} == {"a": 3, "b": 1}
    assert {r.k: r["count"] for r in agg_count(df, ["k"], "v").collect()} == {"a": 3, "b": 0}
    assert [r.v for r in limit_rows(df.where(F.col("v").isNotNull()), 2, [F.col("v").desc()]).collect()] == [3, 2]
    assert limit_rows(df, 3).count() == 3


def test_join_lookup_equals_plain_join_and_spreads_hot_keys(spark):
    # Made-up links: key 7 holds most rows, key 3 a few, key 99 has no lookup row.
    rows = [(7, i) for i in range(500)] + [(3, 1), (3, 2), (99, 5), (None, 6)]
    big = spark.createDataFrame(rows, "k bigint, v int")
    lookup = spark.createDataFrame([(7, "seven"), (3, "three"), (4, "four")], "k bigint, label string")
    for how in ("inner", "left"):
        plain, spread = big.join(lookup, "k", how), join_lookup(big, lookup, "k", how)
        assert spread.columns == plain.columns
        assert spread.exceptAll(plain).count() == 0 and plain.exceptAll(spread).count() == 0
    plan = join_lookup(big.hint("merge"), lookup, "k")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(k" in plan and "_place" in plan


def test_join_lookup_repeats_lookup_rows_of_hot_keys_only(spark, monkeypatch):
    # Made-up links, with the most rows that each key can have.
    monkeypatch.setattr(relational, "ROWS_PER_PLACE", 100)
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows its counts
    try:
        rows = [(7, i, 500) for i in range(500)] + [(3, 1, 20), (3, 2, 20), (99, 5, 1), (None, 6, 1)]
        big = spark.createDataFrame(rows, "k bigint, v int, most bigint")
        lookup = spark.createDataFrame([(7, "seven", 500), (3, "three", 20), (4, "four", 0)], "k bigint, label string, most bigint")
        for how in ("inner", "left"):
            plain, spread = big.join(lookup.drop("most"), "k", how), join_lookup(big, lookup.hint("merge"), "k", how, rows="most")
            assert spread.columns == plain.columns
            assert sorted(map(str, spread.collect())) == sorted(map(str, plain.collect()))
            plan = [spread._jdf.queryExecution().executedPlan()]
            for node in plan:
                plan += [node.children().apply(i) for i in range(node.children().size())]
            repeated = [node.metrics().apply("numOutputRows").value() for node in plan if node.nodeName() == "Generate"]
            assert repeated == [6 + 1 + 1]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)

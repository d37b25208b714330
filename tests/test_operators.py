"""Row-edit, lookup and cube operators on hand-built rows.

All rows here (airlines, airports, tickets, passengers, sign-ups) are made up for the tests.
"""

from pyspark.sql import functions as F

from aerostar.operators.olap import all_subsets, labelled_cube
from aerostar.operators.tables import add_null_column, split_where, update_where
from aerostar.operators.weighting import with_multiplicity


def test_split_where_keeps_unknown_rows(spark):
    df = spark.createDataFrame([(1,), (-1,), (None,)], "x long")
    split = split_where(df, F.col("x") < 0)
    assert sorted((r["x"] is None, r["x"]) for r in split.kept.collect()) == [(False, 1), (True, None)]
    assert [r["x"] for r in split.rejected.collect()] == [-1]


def test_update_where_sets_only_true_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "x long, tag string")
    out = update_where(df, "tag", F.lit("z"), F.col("x") > 1)
    assert [r["tag"] for r in out.orderBy("tag").collect()] == ["a", "c", "z"]


def test_add_null_column_is_typed(spark):
    out = add_null_column(spark.createDataFrame([(1,)], "x long"), "class_id", "string")
    assert out.schema["class_id"].dataType.simpleString() == "string"
    assert out.first()["class_id"] is None


def test_all_subsets_from_full_to_empty():
    assert all_subsets(["a", "b"]) == [["a", "b"], ["a"], ["b"], []]


def test_labelled_cube_with_fixed_key_has_no_grand_total(spark):
    df = spark.createDataFrame([("2009", "x", None, 1), ("2009", "y", "q", 2)], "yr string, a string, b string, n long")
    out = labelled_cube(df, ["a", "b"], {"a": "Any A", "b": "Any B"}, {"n": F.sum("n")}, fixed=["yr"]).collect()
    assert len(out) == 2 + 2 + 2 + 1
    assert {r["yr"] for r in out} == {"2009"}
    assert sum(1 for r in out if r["b"] is None) == 2
    assert [r["n"] for r in out if r["a"] == "Any A" and r["b"] == "Any B"] == [3]


def test_multiplicity_counts_rows_per_value(spark):
    dim = spark.createDataFrame([("X", "C"), ("X", "C"), ("X", "D"), (None, "C")], "city string, country string")
    got = sorted((repr(r["city"]), r["country"], r["w"]) for r in with_multiplicity(dim, ["city", "country"], "w")
                 .collect())
    assert got == [("'X'", "C", 2), ("'X'", "D", 1), ("None", "C", 1)]

"""Whole numbers in text fields, and ranks without shuffle reuse."""

from math import ceil

from dendrospark.functions.numbers import  whole_number
from dendrospark.operators.ranking import rank_within_groups
from dendrospark.sources import distance_text


def test_whole_numbers(spark):
    expected = {
        "12": 12, "12.0": 12, "1.2E1": 12, "120e-1": 12, "0": 0, "-0.0": 0, "9007199254740993": 9007199254740993,
        "1e-19": None, "12.0000000000000000001": None, "1.5": None, "12e-1": None, "x": None, "": None, "0e-5": 0, "1e30": None,
    }
    rows = spark.createDataFrame([(k,) for k in expected], "field string")
    assert {r.field: r.n for r in rows.select("field", whole_number(rows.field).alias("n")).collect()} == expected


def test_ranks_do_not_depend_on_shuffle_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(5000).selectExpr("id % 3 g", "hash(id) v", "id")
        ranked = rank_within_groups(rows, ["g"], ["v", "id"]).toPandas()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    expected = ranked.sort_values(["g", "v", "id"]).groupby("g").cumcount() + 1
    assert (ranked["rank"] == expected.sort_index()).all() and len(ranked) == 5000


def test_pairs_of_lines_are_read_in_one_go(spark):
    texts = [
        (1, 1, "1,2,5"), (1, 1, "1,2,5"), (1, 2, "1,2,5e-1"), (1, 3, "+1, 2.0 ,7.25"), (1, 4, "2,1,9"), (1, 5, "3,3,0"), (1, 6, "-4,3,.5"),
        (2, 1, "1,2,5"), (2, 2, "2,1,"), (3, 1, "999999999999999999,1000000000000000000,1,8"), (4, 1, "1,2"),
    ]
    lines = spark.createDataFrame([(m, "part", n, t) for m, n, t in texts], "matrix_id long, file_name string, line_no long, line string")
    assert {tuple(r) for r in distance_text.pair_extremes(lines).collect()} == {
        (1, 1, 2, 0.5, 7.25), (1, -4, 3, 0.5, 0.5), (3, 999999999999999999, 1000000000000000000, 1.0, 1.0),
    }
    assert distance_text.read_distances(lines).count() == 7

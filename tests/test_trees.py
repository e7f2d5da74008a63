"""Tree queries on deep chains and on saved dendrogram text."""
from dendrospark.plans import saved_trees


def test_cuts_of_saved_trees(spark, tmp_path):
    # Made-up saved trees: a balanced one of five leaves, and one that stopped with four clusters left.
    rows = [(1, "a", line) for line in ("6,1,2", "7,3,4", "8,6,7", "9,5,8")] + [(2, "a", "6,2,3")]
    spark.createDataFrame(rows, "tree_id long, file_name string, line string").write.parquet(f"{tmp_path}/saved_dendrograms.parquet")
    flat = {tuple(r) for r in saved_trees.cut_tree_assign(spark, str(tmp_path), 3).select("tree_id", "point_id", "cluster_id").collect()}
    assert flat == {(1, 1, 6), (1, 2, 6), (1, 3, 7), (1, 4, 7), (1, 5, 5), (2, 1, 1), (2, 2, 6), (2, 3, 6), (2, 4, 4), (2, 5, 5)}
    sizes = saved_trees.cluster_sizes_at_k(spark, str(tmp_path), 3).where("size > 1").select("tree_id", "cluster_id", "size").collect()
    assert {tuple(r) for r in sizes} == {(1, 6, 2), (1, 7, 2), (2, 6, 2)}

"""File jobs: clustering distance folders, compaction and publishing requests."""

import os
import tempfile

import pytest

from dendrospark import jobs
from dendrospark.sources import distance_text as DT

from samples import NINE_POINTS, SEVEN_POINTS


def _write_folder(root, matrix_id, rows, extra=()):
    os.makedirs(os.path.join(root, str(matrix_id)))
    with open(os.path.join(root, str(matrix_id), "part-00000"), "w") as f:
        for s, d, w in rows:
            f.write(f"{s},{d},{w}\n")
            f.write(f"{d},{s},{w}\n")
        for line in extra:
            f.write(line + "\n")


def test_cluster_folders_round_trip(spark):
    src = tempfile.mkdtemp(prefix="folders-")
    _write_folder(src, 1, NINE_POINTS, ["6,6,2.84E-14"])
    _write_folder(src, 2, SEVEN_POINTS, ["id1,id2,distance"])
    dest = os.path.join(tempfile.mkdtemp(prefix="trees-"), "out")
    jobs.cluster_folders(spark, src, dest, 1, "min")
    back = spark.read.text(dest).select("matrix_id", "value").collect()
    lines = sorted(r.value for r in back)
    assert {r.matrix_id for r in back} == {1}
    assert lines[0] == "10,7,9" and len(lines) == 8
    compacted = os.path.join(tempfile.mkdtemp(prefix="compact-"), "c")
    jobs.compact_folders(spark, src, compacted)
    assert spark.read.text(compacted).count() == 2 * (len(NINE_POINTS) + len(SEVEN_POINTS)) + 2


def test_one_file_one_folder_and_files_per_matrix(spark):
    folder = tempfile.mkdtemp(prefix="plain-")
    for part, rows in enumerate((SEVEN_POINTS[:9], SEVEN_POINTS[9:])):
        with open(os.path.join(folder, f"part-{part}"), "w", newline="") as f:
            f.writelines(f"{s},{d},{w}\r\n" for s, d, w in rows)
    out = tempfile.mkdtemp(prefix="trees-")
    whole = jobs.cluster_folders(spark, folder, os.path.join(out, "run"), suffix_time=True).orderBy("line_no").collect()
    assert [r.line for r in whole][:2] == ["8,1,2", "9,3,4"] and len(whole) == 6
    assert [len(name) for name in os.listdir(out)] == [len("run-20240131235959")]
    assert jobs.cluster_folders(spark, os.path.join(folder, "part-0"), os.path.join(out, "one")).count() > 0
    jobs.compact_folders(spark, folder, os.path.join(out, "text"), files=3)
    parts = [n for n in os.listdir(os.path.join(out, "text", "matrix_id=1")) if n.startswith("part")]
    assert 1 < len(parts) <= 3
    back = spark.read.option("lineSep", "\n").text(os.path.join(out, "text")).collect()
    assert sorted(r.value for r in back) == sorted(f"{s},{d},{w}\r" for s, d, w in SEVEN_POINTS)


def test_joining_and_clustering_one_folder(spark, tmp_path):
    source = tmp_path / "parts"
    source.mkdir()
    for part, rows in enumerate((SEVEN_POINTS[:9], SEVEN_POINTS[9:])):
        (source / f"part-{part}").write_text("".join(f"{s},{d},{w}\r\n" for s, d, w in rows))
    rows = jobs.compact_and_cluster(spark, str(source), str(tmp_path / "out")).orderBy("line_no").collect()
    assert [r.line for r in rows][:2] == ["8,1,2", "9,3,4"] and len(rows) == 6
    written = list((tmp_path / "out" / "tree" / "matrix_id=1").glob("part-*"))
    assert written[0].read_text().split() == [r.line for r in rows] and len(written) == 1
    (source / "part-9").write_text("1,2,x\n")  # deliberately malformed
    with pytest.raises(ValueError, match="1,2,x"):
        jobs.compact_and_cluster(spark, str(source), str(tmp_path / "again"))
    assert not (tmp_path / "again" / "tree").exists()


def test_ingestion_rerun_moves_matrices_between_tables(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    schema = "matrix_id long, file_name string, line_no long, line string"

    def ingest(rows):
        DT.ingest_distance_matrices(spark.createDataFrame(rows, schema), f"{root}/pairs", f"{root}/quarantine")
        return [sorted({r.matrix_id for r in DT.ingested(spark, f"{root}/{t}").collect()}) for t in ("pairs", "quarantine")]

    assert ingest([(1, "a", 1, "1,2,3"), (2, "a", 1, "1,2,x"), (3, "a", 1, "1,2,3")]) == [[1, 3], [2]]
    assert ingest([(1, "a", 1, "1,2,x"), (2, "a", 1, "1,2,3")]) == [[2, 3], [1]]


LINES = [(1, f"{s},{d},{w}") for s, d, w in SEVEN_POINTS] + [(2, "1,2,x"), (3, "1,2,5"), (3, "2,3,4")]


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i, m, method, k, 8, f"out/run-{i}/", at) for i, m, method, k, at in rows],
        "request_id long, matrix_id long, method string, k long, num_partitions long, dest_path string, submitted_at long",
    )


def _lines(spark):
    return spark.createDataFrame([(m, "part-0", i, text) for i, (m, text) in enumerate(LINES)],
                                 "matrix_id long, file_name string, line_no long, line string")


def _trees(root):
    found = {}
    for folder, _, names in os.walk(os.path.join(root, "out")):
        for name in names:
            if not name.startswith("."):
                with open(os.path.join(folder, name)) as f:
                    found[name] = f.read().splitlines()
    return found

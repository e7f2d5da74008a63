"""Streaming jobs end in the batch result whatever the arrival order, batch split, and stops."""

import os
import tempfile

import pandas as pd
import pytest

from dendrospark.operators import pairs as P
from dendrospark.operators.merging import spanning_merges
from dendrospark.sources import distance_text as DT
from dendrospark.streaming import jobs as S

BATCH_JOBS = {
    "keep_rows": DT.read_distances,
    "keep_pairs": DT.load_distance_matrices,
    "keep_closest": lambda ls: P.closest_pair_per_group(DT.load_distance_matrices(ls), ["matrix_id"]),
    "keep_trees": lambda ls: spanning_merges(DT.load_distance_matrices(ls), ["matrix_id"]),
    "keep_text": lambda ls: DT.distinct_lines(ls).select("matrix_id", "line"),
}


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def arrivals(sf0001):
    """Lines over three files; every malformed line, and some lines a second time, in the last."""
    lines = pd.read_parquet(os.path.join(sf0001, "distance_lines.parquet"))
    bad = lines["line"].str.contains("[a-zA-Z;]", regex=True) | (lines["line"].str.count(",") < 2)
    good = lines[~bad].sample(frac=1.0, random_state=7)
    folder = tempfile.mkdtemp(prefix="stream-src-")
    for i, chunk in enumerate([good.iloc[::2], good.iloc[1::2], pd.concat([lines[bad], good.iloc[:50]])]):
        chunk.to_parquet(os.path.join(folder, f"part-{i}.parquet"), index=False)
    return folder


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_streams_match_batch_jobs_after_a_stop(spark, sf0001, arrivals, monkeypatch, job):
    lines = spark.read.parquet(os.path.join(sf0001, "distance_lines.parquet"))
    root = tempfile.mkdtemp(prefix="stream-root-")
    append, written = S.append_batch, []

    def stop_in_second_batch(df, root, name, batch_id):
        append(df.limit(1) if batch_id == 1 else df, root, name, batch_id)
        if batch_id == 1:
            written.append(name)
            raise RuntimeError("stopped while writing")

    monkeypatch.setattr(S, "append_batch", stop_in_second_batch)
    with pytest.raises(Exception, match="stopped while writing"):
        getattr(S, job)(S.folder_stream(spark, arrivals, lines.schema, 1), root)
    assert written
    monkeypatch.setattr(S, "append_batch", append)
    got = getattr(S, job)(S.folder_stream(spark, arrivals, lines.schema, 1), root)
    want = BATCH_JOBS[job](lines)
    assert _rows(got, want.columns) == _rows(want, want.columns)

"""Features built from a stream equal those of the whole build, also after a batch failed and was repeated."""
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from signalframe.plans import gait as G
from signalframe.streaming import features as SF

from .conftest import scale_dir


def known(rows):
    return sorted((r.recordId, r.test_type, str(r.window), str(r.error_type), str(r.gait_segment), str(r.y_cadence)) for r in rows.collect())


def test_every_recording_is_built_once_across_failures_and_restarts(spark, tmp_path, monkeypatch):
    tables = scale_dir("sf0.01")
    catalogue = pq.read_table(f"{tables}/walk_records.parquet")
    half = len(catalogue) // 2
    arriving = tmp_path / "arriving"
    arriving.mkdir()
    run = lambda: SF.start_features(spark, str(arriving), tables, f"{tmp_path}/table", f"{tmp_path}/checkpoint").awaitTermination()
    pq.write_table(catalogue.slice(0, half), arriving / "a.parquet")
    write = SF.write_batch

    def write_and_fail(*args):
        write(*args)
        raise RuntimeError("lost after writing")

    monkeypatch.setattr(SF, "write_batch", write_and_fail)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(SF, "write_batch", write)
    run()
    # the second file repeats some rows of the first
    pq.write_table(catalogue.slice(half - 3), arriving / "b.parquet")
    run()
    run()
    whole = known(G.window_feature_matrix(spark, tables).dropDuplicates(["recordId", "test_type", "window", "error_type"]))
    assert known(SF.read_streamed(spark, f"{tmp_path}/table")) == whole and whole


def test_waiting_files_are_built_in_one_batch_of_the_callers_session(spark, tmp_path, monkeypatch):
    (tmp_path / "arriving").mkdir()
    for name in "abc":
        # made-up recordings
        spark.createDataFrame([(name, "p")], "recordId string, healthCode string").toPandas().to_parquet(tmp_path / "arriving" / f"{name}.parquet")
    seen = []
    monkeypatch.setattr(SF, "write_batch", lambda session, batch, *_: seen.append((session is spark, sorted(r.recordId for r in batch.collect()))))
    SF.start_features(spark, f"{tmp_path}/arriving", "", f"{tmp_path}/table", f"{tmp_path}/checkpoint").awaitTermination()
    assert seen == [(True, ["a", "b", "c"])]

"""Model preparation (folds, imputation, scaling) and the streaming catalogue intake."""

import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from signalframe.streaming import intake as IN

from .conftest import scale_dir


def _write_part(folder, rows, name):
    schema = pa.schema([(c, {"string": pa.string(), "bigint": pa.int64()}[t])
                        for c, t in IN.SCHEMAS["walk_records"]])
    cols = {c: [r.get(c) for r in rows] for c, _ in IN.SCHEMAS["walk_records"]}
    pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, name))


def test_stream_intake_survives_restarts(spark):
    rows = pq.read_table(os.path.join(scale_dir("sf0.01"), "walk_records.parquet")).to_pylist()
    base = tempfile.mkdtemp(prefix="intake-")
    src = os.path.join(base, "in")
    os.makedirs(src)
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    half = len(rows) // 2
    _write_part(src, rows[:half], "part-0.parquet")
    IN.ingest_catalogue(spark, src, out, ckpt)
    # the second file repeats rows of the first (export copies) and adds the rest
    _write_part(src, rows[half - 3:], "part-1.parquet")
    IN.ingest_catalogue(spark, src, out, ckpt)
    # a restart with nothing new changes nothing
    got = IN.ingest_catalogue(spark, src, out, ckpt).collect()
    ids = [r["recordId"] for r in got]
    assert len(ids) == len(set(ids)) == len({r["recordId"] for r in rows})
    first = {}
    for r in rows:
        first.setdefault(r["recordId"], r)
    for r in got:
        assert r["healthCode"] == first[r["recordId"]]["healthCode"]
        assert r["table_version"] == first[r["recordId"]]["sourceTable"]


def test_running_intake_picks_up_new_files(spark):
    rows = pq.read_table(os.path.join(scale_dir("sf0.01"), "walk_records.parquet")).to_pylist()
    base = tempfile.mkdtemp(prefix="intake-run-")
    src = os.path.join(base, "in")
    os.makedirs(src)
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    _write_part(src, rows[:5], "part-0.parquet")
    query = IN.start_intake(spark, src, out, ckpt, every="1 second")
    try:
        query.processAllAvailable()
        _write_part(src, rows[3:], "part-1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    got = [r["recordId"] for r in spark.read.schema(IN.OUTPUT_SCHEMA).parquet(out).collect()]
    assert len(got) == len(set(got)) == len({r["recordId"] for r in rows})

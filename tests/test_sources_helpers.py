"""Delimited-table reader, struct flattening and histograms."""

import os
import tempfile

from pyspark.sql import functions as F

from signalframe.functions.columns import flatten_struct, histogram
from signalframe.sources.tables import read_delimited


def test_read_tsv_and_csv(spark):
    folder = tempfile.mkdtemp(prefix="delimited-")
    tsv = os.path.join(folder, "demo.tsv")
    with open(tsv, "w") as fh:
        fh.write("\thealthCode\tage\n0\tp1\t63\n1\tp2\tunknown\n")
    got = read_delimited(spark, tsv, schema="age double").orderBy("healthCode").collect()
    assert [tuple(r) for r in got] == [("p1", 63.0), ("p2", None)]
    csv = os.path.join(folder, "demo.csv")
    with open(csv, "w") as fh:
        fh.write("a,b\n1,x\n")
    assert read_delimited(spark, csv, index_column=False).columns == ["a", "b"]


def test_flatten_struct_and_map(spark):
    df = spark.createDataFrame([(1, {"x": 1.0, "y": 2.0}), (2, None)], "id int, m map<string,double>")
    got = flatten_struct(df, "m").orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, 1.0, 2.0), (2, None, None)]
    s = df.select("id", F.struct(F.lit(1).alias("a"), F.lit("t").alias("b")).alias("f"))
    assert flatten_struct(s, "f").columns == ["id", "f.a", "f.b"]


def test_histogram_bins(spark):
    df = spark.createDataFrame([("a", 18.0), ("a", 19.9), ("a", 20.0), ("b", 120.0), ("b", None)],
                               "g string, v double")
    got = {(r["g"], r["bin_start"]): r["n"] for r in histogram(df, "v", 5.0, ["g"]).collect()}
    assert got == {("a", 15.0): 2, ("a", 20.0): 1, ("b", 120.0): 1}

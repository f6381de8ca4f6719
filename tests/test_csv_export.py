"""CSV exports on disk: numbering across files, typed tables, quarantine."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from chainscope.plans.exports import load_export
from chainscope.sources.csv_export import numbered_lines

# Made-up export lines, with the faults that real ones have.
EXPORT = {
    "transactions.csv": ["tx,block,time,in,out", "t1,b1,1230768000,0,1", "tx,block,time,in,out", "t2,b1,12.9e8,1,2\r", "t3,b1,soon,1,2", "t1,b1"],
    "vout.csv": ["hash,value,n,key", "t1,50,0,{A}", "t1,50,0,{A}", "t2,1,0,", "t2,1,1,{A,B}", ""],
    "vin.csv": ["txid,tx_hash,vout", "t2,t1,0", "t2,t1,"],
    "blocks.csv": ["height,hash,time,difficulty", "1,b1,1230768000,1.5", "1,b1,1230768000,NaN"],
    "prices.csv": ["Date,Open,High,Low,Close,Adj Close,Volume", "2013-01-01,1,1,1,1,13.5,9", "2013-01-02,null,null,null,null,null,null"],
}


def write(folder, files):
    for name, lines in EXPORT.items():
        os.makedirs(folder / name)
        cuts = [round(k * len(lines) / files) for k in range(files + 1)]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            (folder / name / f"part-{k:03}").write_bytes("".join(x + "\n" for x in lines[a:b]).encode())
    return str(folder)


@pytest.mark.parametrize("files, piece", [(1, "128m"), (1, "16b"), (3, "128m"), (9, "20b")])
def test_any_number_of_files(spark, tmp_path, files, piece):
    folder = write(tmp_path / "export", files)
    spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
    try:
        lines = numbered_lines(spark, folder)
        found = {(r.file, r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == {(name, i): line for name, own in EXPORT.items() for i, line in enumerate(own, 1)}
    rows = load_export(spark, folder, str(tmp_path / "out"))
    shown = sorted(str([v for v in r if v is not None]) for r in rows.withColumn("date", F.col("date").cast("string"))
                   .withColumn("value", F.col("value").cast("double")).collect())
    assert shown == sorted(map(str, [
        ["transactions.csv", "t1", "b1", 1230768000], ["transactions.csv", "t2", "b1", 1290000000],
        ["vout.csv", "t1", 50.0, 0, "{A}"], ["vout.csv", "t1", 50.0, 0, "{A}"], ["vout.csv", "t2", 1.0, 0, ""],
        ["vin.csv", "t1", "t2", 0], ["blocks.csv", 1230768000, "b1", 1, 1.5], ["prices.csv", "2013-01-01", 13.5]]))
    rejected = spark.read.parquet(str(tmp_path / "out" / "quarantine")).groupBy("status").count().collect()
    assert {r.status: r["count"] for r in rejected} == {"header": 6, "wrong_field_count": 3, "bad_value": 4}


def test_refuses_to_overwrite(spark, tmp_path):
    folder = write(tmp_path / "export", 2)
    load_export(spark, folder, str(tmp_path / "out"))
    with pytest.raises(AnalysisException, match="(?i)exists"):
        load_export(spark, folder, str(tmp_path / "out"))

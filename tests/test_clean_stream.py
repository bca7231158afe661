"""The clean layer as a stream, on small made-up export folders."""

from __future__ import annotations

import os

from entlens.streaming.clean_stream import read_stream_output, run_clean_layer_stream


def test_a_folder_of_several_files_is_one_batch(spark, tmp_path):
    landed, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    for day, ids in (("2020-11-21", "abca"), ("2020-11-22", "cd")):
        rows = [(f't|{{"_id":{{"$oid":"{i}"}},"entId":"{i}","name":"\\ud800"}}', day) for i in ids]
        lines = spark.createDataFrame(rows, "line string, dt string").selectExpr("line", "cast(dt as date) dt")
        lines.repartition(len(rows)).write.parquet(f"{landed}/{day}")
        run_clean_layer_stream(spark, {}, f"{landed}/*", out, f"{out}-rejects", checkpoint, files_per_trigger=100)
    found = [(r["mongoId"], str(r["dt"]), r["fields"]) for r in read_stream_output(spark, out).orderBy("mongoId").collect()]
    broken = {"name": "\ufffd"}
    assert found == [("a", "2020-11-21", broken), ("b", "2020-11-21", broken), ("c", "2020-11-21", broken), ("d", "2020-11-22", broken)]
    assert sorted(f for f in os.listdir(f"{checkpoint}/clean/commits") if f.isdigit()) == ["0", "1"]

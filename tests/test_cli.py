"""The command line lists every job and writes a job's result."""

from __future__ import annotations

from pitwall import __main__ as cli


def test_every_job_is_offered():
    names = cli.job_names()
    assert "final_driver_standings" in names and "telemetry_by_lap" in names
    assert not [n for n in names if n.startswith("_")]


def test_writes_a_result(spark, data_dir, scratch):
    out = f"{scratch}/podium"
    cli.main(["season_podium", f"{data_dir}/sf0.01", "--out", out])
    rows = spark.read.parquet(out).collect()
    assert sorted(r["place"] for r in rows) == [1, 2, 3]

import json

from goldrec.__main__ import main


def test_command_line_jobs(spark, small_dir, scratch, capsys):
    out = main(["individual-lines", small_dir, f"{scratch}/ind", "--start", "1", "--stop", "5"])
    assert out["written"] + out["quarantined"] == out["scanned"]
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == out
    nested = main(["provider-nested", small_dir, f"{scratch}/prov", "--golden"])
    assert spark.read.parquet(f"{scratch}/prov/records").count() == nested["written"]
    assert main(["extract", small_dir, f"{scratch}/opp"])["total"] == spark.read.parquet(f"{scratch}/opp").count()

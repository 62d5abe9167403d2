"""Physical-plan checks: pushdown, one shuffle per extraction, one Python pass."""

import pytest

from goldrec.plans import cells, individual, provider


def plan(df, capsys):
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        df.explain()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    return capsys.readouterr().out


def test_key_range_reaches_the_scan(spark, small_dir, capsys):
    out = plan(cells.cells_in_key_range(spark, small_dir), capsys)
    assert "GreaterThanOrEqual(row_key,1)" in out and "LessThan(row_key,110900230)" in out
    out = plan(individual.individual_snapshot_lines(spark, small_dir, start="1", stop="2"), capsys)
    assert "GreaterThanOrEqual(row_key,1)" in out and "LessThan(row_key,2)" in out


@pytest.mark.parametrize("job", [
    individual.individual_snapshot_lines,
    individual.individual_full_lines,
    individual.individual_source_keys,
    provider.provider_snapshot_lines,
    provider.provider_current_keys,
    provider.provider_role_source_ids,
], ids=lambda f: f.__name__)
def test_one_shuffle_and_one_python_pass(spark, small_dir, capsys, job):
    out = plan(job(spark, small_dir), capsys)
    assert out.count("Exchange hashpartitioning(row_key") == 1
    assert out.count("Exchange") == 1
    assert out.count("ArrowEvalPython") == 1


def test_nested_records_parse_once(spark, small_dir, capsys):
    out = plan(provider.provider_golden_records(spark, small_dir), capsys)
    assert out.count("Exchange") == 1 and out.count("from_xml(") == 1
    # The second pass only gets the documents of an unusual layout.
    assert out.count("ArrowEvalPython") == 2


def test_payload_columns_pruned(spark, small_dir, capsys):
    out = plan(cells.cell_scan_count(spark, small_dir), capsys)
    assert "ReadSchema: struct<row_key:string,family:string,qualifier:string>" in out

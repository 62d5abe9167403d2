"""Jobs whose result plain SQL can state, checked against DuckDB."""

import duckdb
import pytest

from goldrec.plans import cells, opportunity

TABLES = ["party_cells", "provider_cells", "opportunity"]

CASES = [
    (cells.cells_in_family, cells.CELLS_IN_FAMILY_SQL),
    (cells.cells_in_key_range, cells.CELLS_IN_KEY_RANGE_SQL),
    (cells.cells_in_time_range, cells.CELLS_IN_TIME_RANGE_SQL),
    (cells.cell_scan_count, cells.CELL_SCAN_COUNT_SQL),
    (cells.cell_versions_per_key, cells.CELL_VERSIONS_PER_KEY_SQL),
    (cells.latest_status_counts, cells.LATEST_STATUS_COUNTS_SQL),
    (cells.status_history, cells.STATUS_HISTORY_SQL),
    (cells.cell_table_compaction, cells.CELL_TABLE_COMPACTION_SQL),
    (opportunity.opportunity_status_counts, opportunity.STATUS_COUNTS_SQL),
]


def duck(tables_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(rows):
    def cell(v):
        return bytes(v) if isinstance(v, (bytes, bytearray, memoryview)) else v

    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, where, job, sql):
    d = request.getfixturevalue(where)
    got = norm(tuple(r) for r in job(spark, d).collect())
    assert got == norm(duck(d, sql))

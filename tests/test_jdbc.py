"""Ranges of a read from a database.  No database runs here: the statements are tried on a view."""

import pytest

from goldrec.sources.jdbc import GROUP_ENDS_SQL, range_predicates


@pytest.mark.parametrize("column", ["opportunity_id", "account_id"])
def test_ranges_hold_every_row_once(spark, small_dir, column):
    rows = spark.read.parquet(f"{small_dir}/opportunity.parquet")
    rows.createOrReplaceTempView("ranged")
    ends = [r[0] for r in spark.sql(GROUP_ENDS_SQL.format(column=column, n=8, table="ranged")).collect()]
    sizes = [rows.where(p).count() for p in range_predicates(column, ends)]
    assert sum(sizes) == rows.count() and len(sizes) > 4
    # One value, or the rows without one, may hold more than an eighth.
    largest = max(r["count"] for r in rows.groupBy(column).count().collect())
    assert max(sizes) <= rows.count() / 8 + 1 + 2 * largest * (largest > 1)


def test_few_values():
    assert range_predicates("k", []) == ["1 = 1"] == range_predicates("k", [7, 7])
    assert range_predicates("k", [9, 2, 2]) == ["k <= 2 OR k IS NULL", "k > 2"]

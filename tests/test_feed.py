"""Delimited text: one tokenizer, the column count, and the typed load."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from goldrec.plans import feed
from goldrec.sources import delimited

# Made-up lines with the fields they hold.
LINES = {
    'a|"c:\\"|d': ["a", "c:\\", "d"],
    'x"1|2"y': ['x"1', '2"y'],
    '5" pipe|6" pipe|z': ['5" pipe', '6" pipe', "z"],
    '"he said ""x|y"""|b': ['he said "x|y"', "b"],
    "|||": [None] * 4,
    '""|"a|b"| ': [None, "a|b", " "],
    '"open|end': ['"open', "end"],
    '"a"b|c': ['"a"b', "c"],
    "one": ["one"],
    '""""|\\|': ['"', "\\", None],
    '"' + "q" * 20_000 + '""' * 5_000 + '"|z': ["q" * 20_000 + '"' * 5_000, "z"],
}


def test_fields(spark):
    rows = spark.createDataFrame([(x,) for x in LINES], "line string")
    assert {r[0]: r[1] for r in rows.select("line", delimited.fields(F.col("line"))).collect()} == LINES
    bad = {r.line: r.fields for r in delimited.malformed_rows(rows, 2).collect()}
    good = delimited.well_formed_rows(rows, 2).count()
    assert bad == {x: len(f) for x, f in LINES.items() if len(f) != 2} and good + len(bad) == len(LINES)


def test_only_one_carriage_return_at_the_end_goes(spark):
    # Made-up lines with several line ends; U+2028 and U+0085 are ordinary characters here.
    lines = ["a|b\r", "a|b\r\r", "a|b\r\u2028", "a|b \u0085", "a|\rb", "\r", " \r\r", "\u2028|"]
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r) for r in delimited.well_formed_rows(rows, 2).collect()]
    assert got == [("a", "b"), ("a", "b\r"), ("a", "b\r\u2028"), ("a", "b \u0085"), ("a", "\rb"), ("\u2028", None)]


def test_first_file_by_name_decides(spark, scratch):
    # Made-up files: the largest one starts with a short line.
    for name, lines in (("a.txt", ["", "1|2|3", "4|5|6"]), ("b.txt", ["7|8", *["x|y|z"] * 500])):
        spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.text(f"{scratch}/{name}")
    folder = f"{scratch}/*.txt"
    assert delimited.read_delimited(spark, folder).count() == 502
    assert [tuple(r) for r in delimited.read_delimited(spark, folder, n_fields=2).collect()] == [("7", "8")]
    with pytest.raises(ValueError):
        spark.createDataFrame([(" ",)], "line string").write.text(f"{scratch}/blank")
        delimited.read_delimited(spark, f"{scratch}/blank")


def test_typed_load(spark, scratch):
    # Made-up opportunities: repeated, conflicting, and badly typed lines.
    lines = [
        "1|WON|S1| 10.5 |2020-02-29|7|note", "1|WON|S1|10.50|2020-02-29| 7|note", " -2 |||||| ", "3|A|B|1|2021-01-01|1|x",
        "3|A|B|2|2021-01-01|1|x", "4|A|B|1.234|2021-01-01|1|x", "5|A|B|1|2021-02-29|1|x", "99999999999999999999|A|B|1||1|x",
        "|A|B|1||1|x", "6|short", "", "7|A|B|99999999999999999|2021-01-01|1|x", '8|A|B|-1|2021-01-01|1|"p|q"',
    ]
    counts = feed.run_feed_load(spark, spark.createDataFrame([(x,) for x in lines], "line string"), f"{scratch}/out")
    rows = {tuple(r) for r in spark.read.parquet(f"{scratch}/out/opportunities").collect()}
    assert rows == {
        (1, "WON", "S1", Decimal("10.50"), date(2020, 2, 29), 7, "note"), (-2, None, None, None, None, None, " "),
        (8, "A", "B", Decimal("-1.00"), date(2021, 1, 1), 1, "p|q"),
    }
    reasons = {r.line[:2]: r.reason for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert reasons == {"3|": "conflict", "4|": "bad_value", "5|": "bad_value", "99": "bad_value", "|A": "no_id", "6|": "field_count", "7|": "bad_value"}
    assert counts == {"read": 12, "loaded": 3, "rejected": 8, "repeated": 1}

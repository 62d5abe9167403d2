"""Jobs over both domains, histories and merged records, against plain Python."""

import re
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest
from goldrec.plans import links

CORE = ["entity_id", "first_name", "middle_name", "last_name", "birth_date", "ssn"]


def versions(d):
    """Every stored document of each record by time."""
    out = defaultdict(dict)
    for r in pq.read_table(f"{d}/party_cells.parquet").to_pylist():
        if (r["family"], r["qualifier"]) == ("ri", "rawXml"):
            out[r["row_key"]][r["ts"]] = r["value"].decode("utf-8", "replace")
    return out


def day(text):
    for pattern, order in ((r"(\d{4})-(\d{1,2})-(\d{1,2})( .*)?", (1, 2, 3)), (r"(\d{1,2})/(\d{1,2})/(\d{4})( .*)?", (3, 1, 2))):
        if m := re.fullmatch(pattern, text or ""):
            try:
                return date(*(int(m[i]) for i in order))
            except ValueError:
                return None


def test_link_by_ssn_prefers_the_birth_date(spark):
    # Made-up people: three share an SSN, two of them a birthday.
    people = [("9", "1", date(2000, 1, 1)), ("10", "1", date(1999, 1, 1)), ("8", "1", date(2000, 1, 1)), ("7", "2", None), ("6", None, date(2000, 1, 1))]
    doctors = [("a", "1", date(2000, 1, 1)), ("b", "1", date(1970, 1, 1)), ("c", "2", date(2000, 1, 1)), ("d", None, date(2000, 1, 1)), ("e", "1", None)]
    frames = (spark.createDataFrame(rows, "row_key string, digits string, born date") for rows in (doctors, people))
    assert sorted(tuple(r) for r in links.link_by_ssn(*frames).collect()) == [
        ("a", "8", 3, True), ("b", "10", 3, False), ("c", "7", 1, None), ("d", None, 0, None), ("e", "10", 3, None),
    ]

import re
from collections import Counter

from pyspark.sql import functions as F

from goldrec.llm.quality import judge, judged, line_fails, passing


def base(text):
    """Base counts, from their definitions."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    return (
        n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again),
        n < 50 or 100 * len(again) > 50 * n,
    )


def test_counts(documents):
    rows = documents.select("text", judged(F.col("text")).alias("q")).collect()
    assert len(rows) == documents.count()
    for r in rows:
        assert tuple(r.q)[:6] == base(r.text)
        assert not (r.q.kept and r.q.base_failed)


def test_lines():
    for good in ("A plain sentence with seven words in it.", "Title", "He said: “No!”", "Ein Satz, der länger ist und endet."):
        assert not line_fails(good)
    for bad in (
        "Home | About | News | Contact", "buy### now*** the%%% best&&&", "CLICK THE LINK AND WIN NOW!!", "spam " * 30 + ".",
        "All rights reserved.", "a line of several words that never ends",
    ):
        assert line_fails(bad)


def test_document_loses_lines_and_stays_or_goes(write):
    prose = write("garden", 20).split("\n")
    *_, failed, lost, kept, cleaned = judge("\n".join([*prose, "Home | About | News"]).encode())
    assert (failed, lost, kept) == (False, 5, True) and cleaned.decode() == "\n".join(prose)
    menu = [f"Menu{i} | Shop{i} | Help{i}" for i in range(40)]
    *_, kept, _ = judge("\n".join(prose + menu).encode())
    assert not kept


def test_only_the_bad_sentence_of_a_long_line_goes(write):
    prose = write("harbour", 20).replace("\n", " ")
    for bad in ("Mr. Smith has read our privacy policy with care.", "click here!", "this last sentence has no full stop"):
        *_, lost, kept, cleaned = judge(f"{prose} {bad}".encode())
        assert (lost, kept, cleaned.decode()) == (len(bad.split()), True, prose)
    *_, lost, kept, cleaned = judge(f"We use cookies. {prose}".encode())
    assert (lost, kept, cleaned.decode()) == (3, True, prose)
    assert passing("天気がいい。© 会社。「散歩する。」") == "天気がいい。「散歩する。」"


def test_end_marks_of_other_scripts():
    words = "one two three four five six"
    for end in ("।", "॥", "؟", "۔", "։", "።", "။", "។", "。」", "ครับ"):
        assert not line_fails(words + end)
    assert line_fails(words)


def test_no_rows(nothing):
    assert nothing.select(judged(F.col("text")).alias("q")).where("q.kept").count() == 0

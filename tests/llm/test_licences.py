import re

import pytest

from goldrec.llm.licences import PHRASES, Scanner, evaluate, find_licences, postfix, tokens

# All notices here are made up for the test.
TEXTS = [
    "Released UNDER the MIT-License, under the mit license.", "Apache License, Version 2.0 and CC BY-NC; cc by nc cc by nc",
    "é under the mit licenseé under the mit license", "# SPDX-License-Identifier: (MIT OR GPL-3.0-only) AND Apache-2.0\ncode",
    '{"license": "GPL-2.0 WITH Classpath-exception-2.0", "x": 1}', "License: see the file", "GNU General Public License, version 3",
    "", None, "cc by", "spdx license identifier", "SPDX-License-Identifier:", "SPDX-License-Identifier: MIT AND", "under the mit license " * 5000,
]


def places(text):
    """Where each phrase's words stand, looked for word by word."""
    words = re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted(
        (i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
    )


def test_phrases_against_a_plain_search(spark, documents, nothing, nameless):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").unionByName(documents.selectExpr("doc_id + 1000 as doc_id", "text"))
    texts = {r.doc_id: r.text for r in rows.collect()}
    found = {r.doc_id: r for r in find_licences(rows).collect()}
    assert len(found) == len(texts)
    for i, r in found.items():
        assert (r.n_words, sorted((f.word, f.labels[0]) for f in r.found if f.kind == "phrase")) == places(texts[i])
    assert find_licences(nothing).count() == 0
    assert find_licences(nameless).count() == 4


@pytest.mark.parametrize("text, labels, freedom", [
    (TEXTS[3], {"mit", "gpl-3", "apache-2"}, 0.9),
    (TEXTS[4], {"gpl-2"}, 0.5),
    (TEXTS[5], set(), None),
    (TEXTS[6], {"gpl-3"}, 0.4),
    ("License: MIT and see the file", {"mit"}, 0.9),
    ("SPDX-License-Identifier: Own-1.0", {"own-1"}, 0.0),
    ("SPDX-License-Identifier: CC-BY-NC-4.0 OR MIT", {"cc-by-nc-4", "cc-by-nc", "mit"}, 0.9),
    ("Creative Commons Attribution-ShareAlike. All rights reserved.", {"cc-by-sa", "all-rights-reserved"}, 0.0),
])
def test_labels_and_freedom(text, labels, freedom):
    found = Scanner(PHRASES).scan(text.encode())[1]
    assert {x for f in found for x in f[2]} == labels
    assert min((f[3] for f in found if f[3] is not None), default=None) == freedom


@pytest.mark.parametrize("text, order", [
    ("a OR b AND c", "a b c and or"), ("(a or b) and c", "a b or c and"), ("a with e and b", "a e with b and"), ("a and", "a"), ("a and ((", "a"),
    ("(a or b", "a b or"), ("a b", "a"), (") a", ""), ("", ""), ("a\nor b", "a"), ("(a\nor b)", "a b or"), ("a or b or c", "a b or c or"),
])
def test_postfix_order(text, order):
    assert postfix(tokens(text, False)) == order.split()


def test_freedom_of_expressions():
    assert evaluate(["GPL-2.0+", "MIT", "or"]) == (["gpl-2", "mit"], 0.9)
    assert evaluate(["GPL-2.0+", "MIT", "and"]) == (["gpl-2", "mit"], 0.4)
    assert evaluate([]) == ([], 0.0)

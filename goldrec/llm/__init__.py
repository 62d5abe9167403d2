"""Operators that prepare web pages and documents as language-model training data.

A word is everywhere a run of characters other than U+0020 and U+0009 to
U+000D.  Operators take any DataFrame plus the names of its id and text
columns, read no other column, and treat a null text as an empty one unless
they say otherwise.  Ids identify documents: rows that repeat an id are
judged one by one.
"""

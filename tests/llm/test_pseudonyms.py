"""Pseudonyms keep the format, stay linked and replace every value."""

from __future__ import annotations

import re

import pytest

from tillbook.llm.pseudonyms import Permutation, pseudonymize


@pytest.mark.parametrize("n", [1, 2, 3, 10, 100, 257])
def test_permutation(n):
    for key in (b"a", b"b"):
        moved = [Permutation(key)(x, n, "test") for x in range(n)]
        assert sorted(moved) == list(range(n))
        assert n == 1 or all(x != y for x, y in enumerate(moved))


# Made-up personal data, each with a pattern for its format.
PRIVATE = {
    "4539 5787 6362 1486": r"\d{4} \d{4} \d{4} \d{4}",
    "+1 (017) 555-7713": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "97.51.17.173": r"\d+\.\d+\.\d+\.\d+",
    "2021-02-28": r"\d{4}-\d\d-\d\d",
    "31/12/1999": r"\d\d/\d\d/\d{4}",
    "that.30@mail1.example.com": r"[a-z]{4}\.\d\d@mail1\.example\.com",
    'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"': r'token = "[a-z0-9]{40}"',
}
# Numbers that fail their validation, and plain text.
PUBLIC = ["4539578763621487", "999.51.17.173", "2021-02-30", "12,50", "Version 2.0.", "at 10:30", "a@b", "the token of", "1-2-3"]


def test_values(documents):
    rows = [(i, f"in {x} out, {x}!!") for i, x in enumerate(PRIVATE)]
    rows += [(100 + i, f"see {x} here") for i, x in enumerate(PUBLIC)] + [(200, None), (201, ""), (202, " and ".join(PRIVATE))]
    docs = documents(rows).selectExpr("*", "length(text) as n_chars", "1 as replaced")
    got = {r.doc_id: r for r in pseudonymize(docs, b"key").collect()}
    joined = got[202].text
    for i, (value, form) in enumerate(PRIVATE.items()):
        new = re.fullmatch("in (.*) out, (.*)!!", got[i].text)
        assert new[1] == new[2] != value and re.fullmatch(form, new[1]), (value, got[i].text)
        assert new[1] in joined and sum(got[i].replaced) == 2 and got[i].n_chars == len(got[i].text)
    for i, text in rows:
        if i >= 100 and i != 202:
            assert got[i].text == text
    assert all(r.node == "x" for r in got.values())
    assert {r.text for r in pseudonymize(docs, b"other").collect()} & {r.text for r in got.values()} == {t for i, t in rows if i >= 100 and i != 202}
    assert pseudonymize(docs.limit(0), b"key").count() == 0


def test_a_phone_number_has_one_pseudonym(documents):
    """Made-up numbers, each written in several ways; the country stays."""
    ways = {
        "+49": ["+491701234567", "+49 170 1234567", "+49-170-123-4567", "+49 (170) 1234567"],
        "+1": ["+10175557713", "+1 (017) 555-7713", "+1.017.555.7713"], "+353": ["+353 87 123 4567", "+353871234567"],
    }
    rows = [(i, text) for i, text in enumerate(x for some in ways.values() for x in some)]
    new = {rows[r.doc_id][1]: r.text for r in pseudonymize(documents(rows), b"key").collect()}
    for country, some in ways.items():
        digits = {re.sub("[^0-9]", "", new[x]) for x in some}
        assert len(digits) == 1 and digits.isdisjoint({re.sub("[^0-9]", "", some[0])})
        assert all(new[x].startswith(country) and re.sub("[0-9]", "", new[x]) == re.sub("[0-9]", "", x) for x in some)

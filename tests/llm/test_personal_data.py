"""Personal data against plain regular expressions, and words that reveal it.
All names, addresses and numbers are made up for these tests."""

import re

from basketlens.llm.personal_data import TERM, _uses, personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + place % 2) for place, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def holds(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    checks = {"ip": lambda: max(map(int, value.split("."))) <= 255, "card": lambda: 14 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 10 <= len(digits) <= 15}
    return checks.get(kind, lambda: True)()


TEXTS = [
    None, "", "a@b.com_x@y.org z@q ..@.. a@b a@b.c@d.e", "😀 1.2.3.4.5.6.7.8 999.1.1.1 0001.002.3.04 1.2.3", "+1 (555) 123-4567.. +12 +1+1+1 (",
    "4111 1111 1111 1111@x.com 4111-1111-1111-1111 4111 1111 1111 1112", "é" * 50 + " me@here.org\n" * 3, "7" * 5_000 + " x" * 2_000 + "@", "+" * 99 + "123456789012",
]


def test_spans_equal_those_of_plain_expressions(spark):
    rows = list(enumerate(TEXTS)) + [(None, TEXTS[2]), (2, TEXTS[2])]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, row string").repartition(3)
    found = personal_data(docs).collect()
    assert len(found) == len(rows) and personal_data(docs.limit(0)).count() == 0
    for row in found:
        text = TEXTS[2 if row.doc_id is None else row.doc_id] or ""
        want = sorted((m.start(), place, m.end(), kind) for place, (kind, form) in enumerate(PLAIN.items()) for m in re.finditer(form, text) if holds(kind, m[0]))
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind != TERM] == [(kind, start, end) for start, _, end, kind in want]


def test_words_that_reveal_an_address_go(spark):
    """A rare name stands by the address in several contexts; common words don't count."""
    by_address = ["Write to Zebulon about tea: zeb@site.org", "the books of Zebulon (zeb@site.org) are here", "zeb@site.org is where Zebulon gets the mail", "is Zebulon in? Ask zeb@site.org about the rain"]
    others = [f"write about the rain and the books here, is it to get tea in? {n}" for n in range(200)] + ["Zebulon"]
    docs = spark.createDataFrame(list(enumerate(by_address + others)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data(docs, sanitised=True).collect()}
    for n, text in enumerate(by_address):
        assert [text[s.start : s.end] for s in found[n].spans if s.kind == TERM] == ["Zebulon"]
        assert "zeb" not in found[n].sanitised.lower() and "[email]" in found[n].sanitised
    assert all(not found[n].spans and found[n].sanitised == text for n, text in enumerate(others, len(by_address)))


def test_no_python_on_the_way(spark):
    plan = personal_data(spark.createDataFrame([(1, "a@b.org")], "doc_id long, text string"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_counting_words_costs_the_same_however_many_are_candidates(spark):
    """Each text's words go straight into counts; no join sees them before."""
    texts = spark.createDataFrame([("Tea, tea and rain",), ("rain",), ("",), (None,)], "text string")
    uses = _uses(texts)
    assert {row.term: row.uses for row in uses.collect()} == {"tea": 1, "and": 1, "rain": 2}
    assert "Join" not in uses._jdf.queryExecution().optimizedPlan().toString()

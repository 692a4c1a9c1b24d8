"""Personal data against plain patterns, and in disguise. All names, addresses and numbers here are made up for the tests."""

from __future__ import annotations

import random
import re

from wildrange.llm import personal

DISGUISED = {
    "write to jane dot doe at example dot com today": "jane dot doe at example dot com",
    "jane.doe [at] example (dot) org": "jane.doe [at] example (dot) org",
    "ＪＡＮＥ＠ｅｘａｍｐｌｅ．ｃｏｍ!": "ＪＡＮＥ＠ｅｘａｍｐｌｅ．ｃｏｍ",
    "jane@exаmple.com": "jane@exаmple.com",
    "jane@​example.com": "jane@​example.com",
    "call plus one four one five five five five zero one nine nine now": "plus one four one five five five five zero one nine nine",
    "ip one two seven dot 0 dot 0 dot 1": "one two seven dot 0 dot 0 dot 1",
}
CLEAN = ["a polka dot dress", "look at example.com", "one two three four five six seven", "version 1.2.3", "(at) noon", "plus 12"]


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """What the plain patterns match, searched for as they are written down."""
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(d[::-1])) % 10 == 0),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]
    found = sorted((m.start(), rank, m.end()) for rank, (pattern, keep) in enumerate(rules) for m in re.finditer(pattern, text) if keep(m[0]))
    return [(start, end, personal.KINDS[rank]) for start, rank, end in found]


def test_plain_identifiers_match_their_patterns():
    rng = random.Random(2)
    for letters in ("ab@.-_1", "0123 -.+(", "12.+ 5-", "a@.é1"):
        for _ in range(10_000):
            text = "".join(rng.choices(letters, k=rng.randint(0, 40)))
            assert [(s, e, personal.KINDS[r]) for s, r, e in sorted(personal.identifiers(text))] == plain_spans(text)


def test_disguised_identifiers_are_found_in_place(table, odd):
    texts = [*DISGUISED, *CLEAN, *odd, "4111 1111 1111 1111, " * 2000 + "me@example.org"]
    rows = personal.personal_data(table(texts)).collect()
    assert len(rows) == len(texts) and {r["bits"] for r in rows} == {"kept"}
    found = {r["doc_id"]: [r["text"][s["start"] : s["end"]] for s in r["found"]] for r in rows}
    assert [found[i] for i in range(len(DISGUISED))] == [[part] for part in DISGUISED.values()]
    assert all(found[i] == [] for i in range(len(DISGUISED), len(texts) - 1) if i in found)
    assert len(found[len(texts) - 1]) == 2001
    assert personal.personal_data(table([]).limit(0)).count() == 0


def test_identifiers_are_masked_and_all_else_stays(table):
    docs = table(["a me@example.org b", None, "plain"])
    rows = {r["doc_id"]: r for r in personal.without_personal_data(docs).collect()}
    assert [rows[i]["text"] for i in range(3)] == ["a [email] b", None, "plain"]
    assert rows[0]["bits"] == "kept" and len(rows[0]) == len(docs.columns)

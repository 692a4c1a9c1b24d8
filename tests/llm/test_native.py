"""License scans, secret scans and fingerprints, against plain Python."""

from __future__ import annotations

import hashlib
import re

from made_up import words
from pyspark.sql import functions as F

from wildrange.llm import licenses, minhash, secrets

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_license_names_are_found_at_every_place(table, odd):
    texts = ["MIT License MIT, license", "the GNU General\nPublic-License; Apache License", "mit licenses", *odd]
    rows = licenses.license_scan(table(texts)).collect()
    assert len(rows) == len(texts)
    got = {r["doc_id"]: r for r in rows}
    for i, text in enumerate(texts):
        if isinstance(text, tuple):
            continue
        w = split(text)
        at = [j for phrase in ("mit license", "apache license", "general public license") for j in range(len(w)) if w[j : j + len(phrase.split())] == phrase.split()]
        assert (got[i]["n_words"], got[i]["n_base"]) == (len(w), len(at))
        assert (got[i]["first_word"], got[i]["last_word"]) == (min(at, default=None), max(at, default=None))
    assert got[0]["base_labels"] == "mit" and got[1]["base_labels"] == "apache,gpl"


def test_notice_with_edits_is_one_span(table):
    notice = next(n for n in licenses.NOTICES if n.label == "bsd")
    edited = notice.text.replace("binary", "compiled binary").split()
    del edited[15]
    rows = licenses.license_spans(table([" ".join([*words(9, 1).split(), *edited, *words(9, 2).split()]), " ".join(notice.text.split()[:8])])).collect()
    assert [(r["doc_id"], r["label"]) for r in rows] == [(0, "bsd")]
    assert rows[0]["first_word"] == 9 and 0.6 <= rows[0]["cover"] < 1


# The credentials below are made up for the tests.
KEY = "AKIA" + "ABCDEFGH01234567"
TEXTS = [
    f"é password = 'abc-12345' and {KEY}, token=token:abcdefg",
    "api_key: 12345 Secret:\"0123456789abcdef0123456789abcdef\"",
    "AKIA123 deadbeef",
    "\U0001f33f TOKEN=abcdef",
]


def expected_spans(text: str | None) -> list[tuple[int, int, str, int]]:
    rules = [
        ("assign", r"""(?:(?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]
    return sorted((m.start(), rank, kind, m.end()) for rank, (kind, pattern, keep) in enumerate(rules) for m in re.finditer(pattern, text or "") if keep(m))


def test_secret_spans_match_plain_patterns(table, odd, scratch):
    texts = [*TEXTS, *TEXTS[:1], *odd]
    docs = table(texts)
    rows = secrets.secret_scan(docs, f"{scratch}/ledger").collect()
    assert len(rows) == len(texts)
    got = {r["doc_id"]: [tuple(s) for s in r["found"]] for r in rows}
    assert all(got[i] == expected_spans(t) for i, t in enumerate(texts) if not isinstance(t, tuple))
    clean = {r["doc_id"]: r["text"] for r in secrets.without_secrets(docs, f"{scratch}/ledger").collect()}
    assert clean[0] == clean[4] == "é [secret]' and [secret], token=token:abcdefg"
    assert clean[1] == 'api_key: 12345 [secret]"' and clean[2] == TEXTS[2] and clean[5] is None


def test_ledger_reads_only_unseen_texts_and_rules(spark, table, scratch):
    ledger = f"{scratch}/ledger"
    secrets.secret_blobs(table(TEXTS[:2]), ledger)
    first = spark.read.parquet(ledger).count()
    secrets.secret_blobs(table(TEXTS), ledger)
    assert (first, spark.read.parquet(ledger).count()) == (2, 4)
    newer = (secrets.Rule("word", "deadbeef", version=2), *secrets.RULES)
    found = secrets.secret_scan(table(TEXTS), ledger, newer).where("doc_id = 2").first()["found"]
    assert [(s["kind"], s["start"]) for s in found] == [("word", 8)]
    assert {tuple(r["rules"]) for r in spark.read.parquet(ledger).where("size(rules) = 1").collect()} == {("word-2",)}


def test_fingerprint_likeness_follows_shingle_similarity(table, odd):
    base = words(400, 9).split()
    texts = [" ".join(base), " ".join([*base[:300], *words(100, 8).split()]), words(400, 7), "one two three", *odd]
    docs = minhash.with_fingerprint(table(texts).select("doc_id", "text", "bits"))
    rows = {r["doc_id"]: r for r in docs.withColumn("packed", minhash.packed(F.col("bins"))).collect()}
    assert all(len(r["bins"]) == minhash.BINS and len(r["packed"]) == 2 * minhash.BINS for r in rows.values())
    pairs = docs.alias("a").crossJoin(docs.alias("b")).where("a.doc_id < 3 and b.doc_id < 3")
    near = {(r[0], r[1]): r[2] for r in pairs.select("a.doc_id", "b.doc_id", minhash.likeness(F.col("a.bins"), F.col("b.bins"))).collect()}
    assert near[0, 0] == 1 and abs(near[0, 1] - 296 / 496) < 0.15 and near[0, 2] < 0.05
    assert rows[4]["packed"] == rows[5]["packed"] == rows[7]["packed"] != rows[3]["packed"]
    assert rows[9]["packed"] == rows[10]["packed"] and rows[12]["packed"] == rows[13]["packed"]
    assert hashlib.sha256(bytes(rows[0]["bins"])).digest() == hashlib.sha256(bytes.fromhex(rows[0]["packed"])).digest()

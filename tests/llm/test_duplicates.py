"""Near duplicates, shared passages and benchmark items, against brute force."""

from __future__ import annotations

import numpy as np
from made_up import words

from wildrange.llm import benchmark, passages, simhash


def groups_by_brute_force(prints: dict[int, int], bits: int) -> dict[int, int]:
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def near_texts(make_words) -> list[str]:
    base = make_words(60, 3).split()
    texts = [make_words(40, 10 + i) for i in range(15)]
    for i in range(40):
        edited = base.copy()
        edited[i % 60] = f"new{i}"
        texts.append(" ".join(edited))
    return texts + texts[:5]


def test_near_duplicate_groups_match_brute_force(table, odd, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_MEMBERS", 8)  # so that buckets are split here too
    docs = table([*near_texts(words), *[t for t in odd if not isinstance(t, tuple)]])
    rows = simhash.near_duplicates(docs).collect()
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows}
    assert {r["doc_id"]: r["component_id"] for r in rows} == groups_by_brute_force(prints, 3)
    assert len(rows) == docs.count()
    assert {int(r["fingerprint"], 16) for r in rows} == {simhash.fingerprint(r["text"]) for r in docs.collect()}


def test_fingerprint_takes_bits_of_over_half_the_shingles():
    import xxhash

    text = "A b\tc  D e"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c d", "c d e")]
    expected = sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint("a b") == xxhash.xxh64_intdigest("a b", 42)
    assert simhash.fingerprint(" ") == simhash.fingerprint(None) == 0


def test_one_document_of_each_group_stays(table, odd):
    docs = table([*near_texts(words), *odd])
    kept = simhash.without_near_duplicates(docs)
    groups = simhash.near_duplicates(docs.where("doc_id is not null"))
    assert kept.columns == docs.columns
    assert {r[0] for r in kept.where("doc_id is not null").select("doc_id").collect()} == {r[0] for r in groups.select("component_id").collect()}
    assert kept.where("doc_id is null").count() == 1
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_spanning_links_connect_what_brute_force_connects():
    rng = np.random.default_rng(5)
    members = np.unique(np.bitwise_xor(np.uint64(99), (np.uint64(1) << rng.integers(0, 12, (300, 3)).astype(np.uint64)).sum(axis=1, dtype=np.uint64)))
    a, b = simhash.spanning_links(members, 1)
    label = groups_by_brute_force({int(m): int(m) for m in members}, 1)
    assert len(a) == len(members) - len(set(label.values()))
    assert all(label[int(x)] == label[int(y)] for x, y in zip(a, b, strict=True))


def test_shared_passages_are_found_wherever_they_stand(table, odd):
    shared = words(51, 77)
    texts = [words(80, 100 + i) for i in range(12)]
    for i in (2, 5, 9):
        cut = texts[i].split()
        texts[i] = " ".join([*cut[: i * 5], shared.upper() if i == 5 else shared, *cut[i * 5 :]])
    found = passages.repeated_passages(table([*texts, *odd])).collect()
    by_id = {r["doc_id"]: r for r in found}
    assert set(by_id) == {5, 9, 18, 21}  # 17 and 18 are the same long text, 20 and 21 the same line
    assert {by_id[5]["kept_in"], by_id[9]["kept_in"]} == {2}
    for i in (5, 9):
        held = texts[i][by_id[i]["first_char"] : by_id[i]["end_char"]]
        assert held.lower() in shared and len(held.split()) == by_id[i]["n_words"] >= 21


def test_every_line_but_its_first_is_found(table):
    # Made-up lines and paragraphs, some of one word, some in other case and spacing, one paragraph broken elsewhere.
    texts = [
        "Home  | About\n" + words(9, 1) + "\n\nx = 1\nlast line",
        "home | about\n" + words(9, 2) + "\n\n\tX = 1\r\nx + 1",
        words(30, 3) + "\n\nx =\n1\n\n" + words(9, 1) + "\nHome | About",
    ]
    seen, expected = set(), set()
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            if line.strip():
                key = " ".join(line.lower().split())
                expected |= {(i, key)} if key in seen else set()
                seen.add(key)
    expected |= {(2, "x ="), (2, "1")}
    found = set()
    for r in passages.repeated_passages(table(texts)).collect():
        held = texts[r["doc_id"]][r["first_char"] : r["end_char"]]
        found |= {(r["doc_id"], " ".join(line.lower().split())) for line in held.split("\n") if line.strip()}
    assert found == expected


def test_repeats_inside_one_document_are_found(table):
    line, part, loop = words(60, 5), words(60, 7), " ".join(["again"] * 100)
    texts = ["\n".join([line] * 1000), f"{part} {words(3, 8)} {part}", loop, words(60, 6)]
    found = {r["doc_id"]: r for r in passages.repeated_passages(table(texts)).collect()}
    assert set(found) == {0, 1, 2} and all(r["kept_in"] == i for i, r in found.items())
    assert texts[0][: found[0]["first_char"]] == f"{line}\n" and found[0]["end_char"] == len(texts[0])
    assert found[1]["first_char"] >= len(part) and found[1]["n_words"] >= 30
    assert texts[2][: found[2]["first_char"]].split() == ["again"] * passages.UNIT_WORDS
    assert passages.repeated_passages(table([]).limit(0)).count() == 0


def test_documents_without_repeats_keep_the_rest(table):
    texts = ["one \U0001f33f\ntwo\nthree", "new\ntwo\nend", "two", "two\ntwo\nlast", "", None, (None, "two")]
    rows = passages.without_repeated_passages(table(texts)).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {0: texts[0], 1: "new\nend", 2: "", 3: "last", 4: "", 5: None, None: "two"}
    assert {r["doc_id"]: [tuple(k) for k in r["kept"]] for r in rows} == {0: [(0, 15)], 1: [(0, 4), (8, 11)], 2: [], 3: [(8, 12)], 4: [], 5: [], None: [(0, 3)]}


def similarity(a: list[str], b: list[str]) -> float:
    from collections import Counter

    x, y = (Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) for w in (a, b))
    return sum((x & y).values()) / sum((x | y).values())


def best_similarity(text: list[str], item: list[str]) -> float:
    """The highest similarity of any passage of the item's length, also one cut off by the text's ends."""
    n = len(item)
    return max(similarity(text[max(0, s) : s + n], item) for s in range(-n + 1, len(text)) if text[max(0, s) : s + n])


def test_benchmark_items_match_brute_force(spark, table, odd):
    items = [words(n, 500 + n) for n in (2, 4, 7, 15, 22, 38, 50, 59, 130)]
    texts = [words(90, 600 + i) for i in range(20)]
    for i, item in enumerate(items * 2):
        held = item.split()
        if i >= len(items):
            held = held[1:] if i % 2 else [*held[:3], "edit", *held[4:]]
        texts[i] = " ".join([*texts[i].split()[: i * 3], *held, *texts[i].split()[i * 3 :]])
    bench = spark.createDataFrame([*enumerate(items), (0, items[0]), (90, None), (91, " "), (None, "nobody has this item at all")], "item_id long, text string")
    docs = table([*texts, *odd])
    found = {(r["doc_id"], r["item_id"]) for r in benchmark.benchmark_passages(docs, bench).collect()}
    expected = set()
    for i, text in enumerate(texts):
        w = text.split()
        for j, item in enumerate(items):
            if best_similarity(w, item.split()) >= 0.8:
                expected.add((i, j))
    assert found == expected
    clean = benchmark.without_benchmark(docs, bench)
    assert clean.columns == docs.columns
    assert clean.count() == docs.count() - len({i for i, _ in expected})
    assert benchmark.benchmark_passages(docs, bench.limit(0)).count() == 0


def test_items_with_a_shared_opening_in_slices(spark, table, monkeypatch):
    opening = words(24, 1)
    items = [f"{opening} {words(n % 30 + 1, 3000 + n)}" for n in range(400)]
    texts = [f"{words(30, 5000)} {opening} {words(60, 5001)}", f"{words(9, 5002)} {items[399]} {words(9, 5003)}", opening]
    expected = {(i, j) for i, text in enumerate(texts) for j, item in enumerate(items) if best_similarity(text.split(), item.split()) >= 0.8}
    assert (1, 399) in expected and len(expected) < len(items)
    monkeypatch.setattr(benchmark, "SLICE_CHARS", 40_000)
    bench, docs = spark.createDataFrame(enumerate(items), "item_id long, text string"), table(texts)
    assert {(r["doc_id"], r["item_id"]) for r in benchmark.benchmark_passages(docs, bench).collect()} == expected
    assert {r["doc_id"] for r in benchmark.without_benchmark(docs, bench).collect()} == {0, 1, 2} - {i for i, _ in expected}

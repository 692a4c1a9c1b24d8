"""Token alignment against comparing all pairs of tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

from wildrange.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
PARTS = ["<|endoftext|>", "</s>", "<0x41>", "é", "漢字", "🌿", " ", "  ", "\n", "\t", "it's", "A1b2", "...", "½", "  ", "internationalisation", " the", "　", "▁"]


def expected(pair, texts):
    """Tokens, groups and overlaps of each text, with every token compared to every other."""
    docs, seen = [], Counter()
    for text in texts:
        tokens = pair.encode(text or "")
        a, b = (t.tolist() for t in tokens) if tokens else ([], [])
        ends = [[sum(pair.sizes[k][i] for i in ids[: n + 1]) for n in range(len(ids))] for k, ids in enumerate((a, b))]
        spans = [list(zip([0, *e], e, strict=False)) for e in ends]
        links = [(a[i], b[j]) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if max(s, t) < min(e, f)]
        both = [0, *sorted(set(ends[0]) & set(ends[1]))]
        groups = ["|".join(",".join(str(i) for i, e in zip(ids, own, strict=True) if lo < e <= hi) for ids, own in zip((a, b), ends, strict=True)) for lo, hi in zip(both, both[1:], strict=False)]
        seen.update(links)
        docs.append((len(a), len(b), groups, links))
    highest = Counter()
    for (_, b), n in seen.items():
        highest[b] = max(highest[b], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(seen[p] == highest[p[1]] for p in links), sum(seen[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for n_a, n_b, groups, links in docs
    ]


def test_alignment_matches_comparing_all_tokens(table, odd, monkeypatch):
    rng = random.Random(5)
    short = [t for t in odd if not isinstance(t, str) or len(t) < 1000]
    texts = [*short, *["".join(rng.choices(PARTS, k=rng.randint(1, 25))) for _ in range(120)], "a " * 3000]
    docs = table(texts)
    rows = docs.select("doc_id", "text").collect()
    want = expected(alignment.TokenizerPair(*FILES), [r["text"] for r in rows])
    for links in (1 << 23, 200):
        monkeypatch.setattr(alignment, "BLOCK_LINKS", links)
        monkeypatch.setattr(alignment, "BATCH_CHARS", links)
        got = alignment.token_alignment(docs, *FILES).collect()
        assert Counter(map(tuple, got)) == Counter((r["doc_id"], *w) for r, w in zip(rows, want, strict=True))
    assert alignment.token_alignment(docs.limit(0), *FILES).count() == 0

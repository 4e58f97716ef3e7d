"""The audit of sources against a plain count of the same documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from termsim.llm.source_terms import sort_pointers, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(rows, min_docs, top):
    counts, docs, lang_counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        found = TERM.findall("".join(c.lower() if c.isascii() else c for c in text))
        sources[lang].add(source)
        counts[lang, source].update(found)
        lang_counts[lang].update(found)
        docs[lang].update(set(found))
    out = []
    for lang, own in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole, by_source = shares(lang_counts[lang]), {s: shares(counts[lang, s]) for s in own}
        for s, p in by_source.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), o) for o, q in by_source.items() if o != s]
            terms = [(whole[t] - p[t], t) for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda r: (r[0], r[1].encode()))
                out += [(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(found[:limit])]
    return sorted(out)


def test_audit_matches_plain_counts(spark, odd_docs):
    draw = random.Random(5)
    pool = ["the", "The", "of", "über", "Ünï", "naïve", "internationalisation", "internationalization", "a1b", "x" * 40, "日本語"]
    rows = [
        (" ".join(draw.choices(pool, k=draw.randint(0, 30))), draw.choice(["en", "de", None]), draw.choice(["a", "b", "", None, "ü"]))
        for _ in range(400)
    ]
    rows += [("", "en", "silent"), (None, "fr", "only"), ("lonely", "it", None)]
    table = spark.createDataFrame([(*r, "z", 3) for r in rows], "text string, lang string, source string, term string, count int")
    for least, top in ((5, 3), (1, 50), (1000, 50)):
        found = source_divergence(table.repartition(4), least, top)
        assert sorted(map(tuple, found.collect())) == plain_audit(rows, least, top)
    odd = [(r.text, r.lang, r.source) for r in odd_docs.collect()]
    assert sorted(map(tuple, source_divergence(odd_docs, 1, 9).collect())) == plain_audit(odd, 1, 9)


def test_no_documents(no_docs):
    assert source_divergence(no_docs).count() == 0


def test_pointers_sort_by_whole_words():
    words = [b"abcdefgh", b"abcdefghi", b"abcdefgh", b"b", b"a" * 30, b"a" * 30, b"a" * 29 + b"b", b"abcdefghi"]
    lengths = np.array([len(w) for w in words])
    starts = np.cumsum(lengths) - lengths
    order, run = sort_pointers(np.frombuffer(b"".join(words), np.uint8), starts, lengths)
    assert [words[i] for i in order] == sorted(words)
    assert order.tolist() == sorted(range(len(words)), key=lambda i: (words[i], i))
    assert all((run[i] == run[i - 1]) == (words[order[i]] == words[order[i - 1]]) for i in range(1, len(words)))

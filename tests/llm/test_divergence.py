"""The source audit against plain Python integers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from saleslake.llm.divergence import source_divergence
from tests.compare import assert_same


def brute(rows, min_docs):
    texts = defaultdict(list)
    for lang, source, text in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        texts[lang or "", source or ""].append([re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found])
    out = []
    for lang in {key[0] for key in texts}:
        held = Counter(t for key, docs in texts.items() if key[0] == lang for d in docs for t in set(d))
        kept = sorted(t for t, n in held.items() if n >= min_docs)
        uses = {s: Counter(t for d in docs for t in d if held[t] >= min_docs)
                for (own, s), docs in texts.items() if own == lang}
        def shares(count):
            total = sum(count.values())
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        everything = shares(sum(uses.values(), Counter()))
        p = {s: shares(count) for s, count in uses.items()}
        for s in uses:
            pairs = [(-sum(gap(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in uses if o != s]
            terms = [(-gap(p[s][t], everything[t]), t.encode(), t) for t in kept
                     if uses[s][t] and p[s][t] > everything[t]]
            out += [(lang, s, "pair", o, -v, k) for k, (v, _, o) in enumerate(sorted(pairs), 1)]
            out += [(lang, s, "term", t, -v, k) for k, (v, _, t) in enumerate(sorted(terms)[:10], 1)]
    return out


@pytest.mark.parametrize("min_docs", [1, 3, 10, 1000])
def test_audit_matches_plain_integers(spark, min_docs):
    # Made-up words in several spellings, so that one document holds a term in different chunks.
    rng = random.Random(min_docs)
    words = ["Wort", "wort,", "WORT", "a-b-a", "É", "é", "x y", "12", "...", "\U0001f600z", "tail"]
    words += [w + end for w in ("one", "Two", "three", "four") for end in ("", ".", "!", ";x")]
    rows = [(rng.choice(["de", "en", None]), rng.choice(["s1", "S2", "é3", None]),
             rng.choice([" ", "\n", "\t "]).join(rng.choices(words, k=rng.randint(0, 9)))) for _ in range(60)]
    rows += [("en", "s1", None), ("fr", "only", "alone"), ("fr", "none", ""), rows[0], rows[0]]
    rows.append(("de", "S2", "long" * 30000 + " Wort" * 5000))
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows],
                               "lang string, source string, text string, term string, docs int").repartition(3)
    assert_same(source_divergence(df, min_docs).collect(), brute(rows, min_docs))


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).isEmpty()

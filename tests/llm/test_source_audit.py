"""The audit of sources against plain counting.  The texts are made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np

from quire.llm import source_audit


def by_counting(rows, min_docs=30, top=50):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        docs[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
    out = []
    for lang in docs:
        kept = [t for t in docs[lang] if docs[lang][t] >= min_docs]
        of = {s: c for (a, s), c in counts.items() if a == lang}
        whole = sum(of.values(), Counter())

        def shares(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1000000000 * (c[t] + 5) // total for t in kept}

        p, q = {s: shares(c) for s, c in of.items()}, shares(whole)
        for s in of:
            pair = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in of if o != s]
            term = [(p[s][t] - q[t], t) for t in kept if of[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", pair), ("term", term)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, r + 1) for r, (value, item) in enumerate(items)
                        if part == "pair" or r < top]
    return sorted(out)


def test_audit_of_odd_rows(spark):
    rows = [(f"The cat{'s' * (i % 3)}, the {'dog' * (i % 5)} über_ALL {chr(0x1F600 + i % 4)} x{i}", f"l{i % 2}", f"s{i % 4 // 2}")
            for i in range(60)]
    rows += [(None, "l0", "s9"), ("", None, None), ("1 2 3", "l1", None), ("alone", "l7", "s"), ("cat " * 50_000, "l0", "s0")]
    table = spark.createDataFrame([(*r, "?") for r in rows], "text string, lang string, source string, n string").repartition(3)
    for top in (1, 3, 50):
        found = source_audit.audit_sources(table, min_docs=3, top=top)
        assert sorted(tuple(r) for r in found.collect()) == by_counting(rows, 3, top)
    assert source_audit.audit_sources(table.limit(0)).isEmpty()


def test_skyband_keeps_what_few_dominate():
    rng = np.random.default_rng(3)
    n, lang_n = rng.integers(0, 40, (2, 900))
    ahead = [int(((n[:i] >= n[i]) & (lang_n[:i] <= lang_n[i])).sum()) for i in range(900)]
    assert source_audit.skyband(n, lang_n, 4).tolist() == [i for i in range(900) if ahead[i] < 4]


def test_audit_of_odd_tables(spark, odd_dir):
    rows = [(r.text, r.lang, r.source) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in source_audit.document_source_audit(spark, odd_dir).collect()) == by_counting(rows)

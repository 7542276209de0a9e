"""Phrase mining against direct counting."""

from __future__ import annotations

import random
import re
from collections import Counter

from spcflow.llm import collocations


def _direct(rows, least, top):
    """The same phrases by counting every one in memory."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 6):
                counts.setdefault(lang, Counter()).update(
                    tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        inside = set()
        for longer, count in frequent.items():
            inside |= {longer[i:j] for i in range(len(longer)) for j in range(i + 2, len(longer) + 1)
                       if j - i < len(longer) and count >= found[longer[i:j]]}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in inside:
                score, _, left, right = min(
                    (1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k,
                     found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def test_equals_direct_counts_over_several_ranges(spark, monkeypatch):
    monkeypatch.setattr(collocations, "RANGE_ROWS", 20)
    draw = random.Random(5)
    words = ["Of", "the", "new", "York", "é", "a", "x,", "b.", "to", "be\n", "or\tnot"]
    rows = [(draw.choice(["en", "en", "de", None]), " ".join(draw.choices(words, k=40)))
            for _ in range(120)]
    rows += [("en", "in the city of new york"), (None, None), ("fr", ""), ("fr", " \n, ")] * 9
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = collocations.mine_collocations(docs, least=5, top=50)
    expected = _direct(rows, 5, 50)
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == expected


def test_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.mine_collocations(docs).count() == 0

"""Text statistics and outlier rejection on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from spcflow.llm.outliers import judge_texts

ODD = [None, "", " \n\t", "one", "a b c d e f g h a b c d e f g h", "x y\n\nx y\n x y\nx y",
       "#* $% & |<>", "a " * 40, ("p q r s t u v w x " * 3 + "\n") * 3, "é" * 5000]


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(grams)
    repeated = {i + j for i, gram in enumerate(grams) if often[gram] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_and_verdicts(spark):
    draw = random.Random(3)
    plain = [" ".join("".join(draw.choices("etaoinshr", k=draw.randint(2, 8)))
                      for _ in range(draw.randint(30, 300))) + "." for _ in range(600)]
    junk = [re.sub(r"(\w+)", r"\1$$%", text) for text in plain[:40]]
    texts = [*ODD, *plain, *junk]
    # The extra column shares a name with one that the operator makes.
    docs = spark.createDataFrame(
        [(i, text, "en" if i % 7 else None, "a" if i % 3 else None, 1) for i, text in enumerate(texts)],
        "doc_id long, text string, lang string, source string, n_words int")
    rows = {r.doc_id: r for r in judge_texts(docs.union(docs.where("doc_id = 20"))).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        row = rows[i]
        counts = _counts(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines,
                row.n_repeat_words) == counts
        assert row.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (row.base_failed and row.kept)
    first, last = len(ODD), len(ODD) + len(plain)
    assert sum(rows[i].kept for i in range(first, last)) >= 0.99 * len(plain)
    assert not any(rows[i].kept for i in range(last, len(texts)))


def test_no_rows(spark):
    assert judge_texts(spark.createDataFrame(
        [], "doc_id long, text string, lang string, source string")).count() == 0

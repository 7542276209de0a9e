"""Operators on documents against plain restatements, over small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spcflow.llm import repeats
from spcflow.llm.bpe import WordBpe, encode_and_decode
from spcflow.llm.fingerprints import fingerprint_documents
from spcflow.llm.language import identify_language
from spcflow.llm.licenses import Intervals, scan, scan_licenses
from spcflow.llm.packing import pack_documents
from spcflow.llm.quality import score_quality
from spcflow.llm.repeats import known_repeats, remove_repeats, repeat_groups
from spcflow.llm.similarity_join import join_similar
from spcflow.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_tokens long"


def _texts() -> list:
    """Random words with copies, edited copies, a shared passage, and odd rows."""
    chance = random.Random(5)
    words = ["".join(chance.choices("abcdeéß漢 ", k=chance.randint(2, 9))).strip() or "x"
             for _ in range(400)]
    texts = [" ".join(chance.choices(words, k=chance.randint(1, 150))) for _ in range(40)]
    shared = " ".join(chance.choices(words, k=30))
    edited = texts[3].split()
    edited[len(edited) // 2] = "edited"
    texts += [texts[3], " ".join(edited), shared + " " + texts[5], texts[6] + "\n" + shared,
              "word " * 9000, "All rights reserved. GNU General Public License, version 2.",
              "<|endoftext|> it's", "", "  \n", "123 !!", "short", "short", None]
    return texts


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(
        [(3 * i, t, None, None if i % 2 else "s", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for _ in sets:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets[:a]):
                if one and other and 100 * len(one & other) >= 80 * len(one | other):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar(docs).collect()}
    assert got == {3 * i: (len(s), 3 * root[i]) for i, s in enumerate(sets)}


def test_only_the_earliest_equal_stretch_is_not_yet_a_known_repeat():
    anchor, whole = np.array([7, 7, 7, 7, 8], np.uint64), np.array([1, 1, 2, 1, 1], np.uint64)
    keys, begins = np.array([5, 3, 1, 3, 9]), np.array([0, 40, 0, 10, 0])
    assert known_repeats(anchor, whole, keys, begins).tolist() == [True, True, False, False, False]
    assert not len(known_repeats(anchor[:0], whole[:0], keys[:0], begins[:0]))


def _without_repeats(texts) -> dict:
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        expected[3 * i] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    return expected


def test_repeated_passages_equal_brute_force(docs, texts):
    rows = remove_repeats(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == _without_repeats(texts)
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in rows)


def test_no_task_compares_all_texts_around_a_frequent_line(spark, monkeypatch):
    most = 30

    def bounded(stretches, length):
        assert len(stretches) <= most
        return repeat_groups(stretches, length)

    monkeypatch.setattr(repeats, "CROWD", 5, raising=False)
    monkeypatch.setattr(repeats, "TASK_STRETCHES", 5)
    monkeypatch.setattr(repeats, "repeat_groups", bounded)
    chance = random.Random(6)
    line = "".join(chance.choices("abcdefgh ", k=130))
    ends = ["".join(chance.choices("abcdefgh ", k=60)) for _ in range(12)]
    texts = ["".join(chance.choices("xyz ", k=50)) + chance.choice(ends) + line
             + chance.choice(ends) + "".join(chance.choices("xyz ", k=50)) for _ in range(300)]
    table = spark.createDataFrame([(3 * i, t) for i, t in enumerate(texts)],
                                  "doc_id long, text string").repartition(7)
    assert {r.doc_id: bytes(r.kept) for r in remove_repeats(table).collect()
            } == _without_repeats(texts)


def test_fingerprints(docs, texts):
    rows = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    assert len(rows) == len(texts)
    filled = [t or "" for t in texts]
    for i, text in enumerate(filled):
        half = len(text) // 2
        edited = text[:len(text) - half] + filled[(i + 1) % len(filled)][:half]
        assert rows[3 * i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[9].fingerprint == rows[120].fingerprint != rows[12].fingerprint
    assert rows[3 * len(texts) - 3].fingerprint == ""


def test_encoders_equal_the_libraries(docs, texts, tokenizers):
    import sentencepiece
    from tokenizers import Tokenizer

    filled = [t or "" for t in texts]
    library = Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json")
    for row in encode_and_decode(docs, f"{tokenizers}/word_bpe_49k.json").collect():
        ids = library.encode(filled[row.doc_id // 3], add_special_tokens=False).ids
        assert list(memoryview(bytes(row.ids)).cast("I")) == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    model = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizers}/piece_bpe_32k.model")
    for row in count_tokens(docs, f"{tokenizers}/piece_bpe_32k.model").collect():
        assert row.n_tokens == len(model.encode(filled[row.doc_id // 3]))


def test_packing_holds_every_token_once(docs, texts, tokenizers):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    rows = pack_documents(docs, f"{tokenizers}/byte_bpe_50k.json", keep_ids=True).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == 3 * i)
        ids = list(memoryview(b"".join(p for _, p in pieces)).cast("I"))
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
    sequences = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 2048 and len(sequences) <= sum(sequences.values()) / 2048 + 1


def test_licenses(docs):
    row = {r.doc_id: r for r in scan_licenses(docs).collect()}[3 * 45]
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (9, 2, 0, 4)
    assert row.base_labels == "gpl,reserved" and "gpl-2" in row.labels.split(",")


@pytest.mark.parametrize(("notice", "label"), [
    ("released under the GNU GPL", "gpl"), ("LGPL", "lgpl"), ("the MPL.", "mpl"), ("AGPL", "agpl"),
    ("EUPL", "eupl"), ("CDDL", "cddl"), ("GPLv3", "gpl-3"), ("GPLv2+", "gpl-2"), ("GPL3", "gpl-3"),
    ("LGPLv2.1", "lgpl-2.1"), ("MPLv2.0", "mpl-2.0"), ("GNU GFDL", "gfdl"),
    ("This program is free software; you can redistribute it and/or modify it", "gpl"),
    ("This library is free software; you can redistribute it and/or modify it", "lgpl"),
    ("Licensed to the ASF under one or more contributor license agreements.", "apache-2.0"),
    ("Unless required by applicable law or agreed to in writing, software distributed under the "
     "License is distributed on an \"AS IS\" BASIS", "apache-2.0"),
    ("Licensed under Apache", "apache"), ("distributed under the EPL", "epl"),
    ("shall be included in all copies or substantial portions of the Software", "mit"),
    ("Redistributions of source code must retain the above copyright notice", "bsd"),
    ("Redistributions in binary form must reproduce the above copyright notice", "bsd"),
    ("All advertising materials mentioning features or use of this software", "bsd-4-clause"),
    ("The origin of this software must not be misrepresented", "zlib"),
    ("Altered source versions must be plainly marked as such", "zlib"),
    ("Permission is hereby granted, free of charge, to any person or organization", "bsl-1.0"),
    ("This is free and unencumbered software", "unlicense"),
    ("Neither the Font Software nor any of its individual components may be sold by itself", "ofl"),
    ("with no Invariant Sections, no Front-Cover Texts", "gfdl"),
    ("has waived all copyright and related or neighboring rights", "cc0"),
    ("The Software shall be used for Good, not Evil.", "json"),
    ("Permission to use, copy, modify, and distribute this software and its documentation", "hpnd"),
    ("with or without modification, are permitted in any medium without royalty", "fsfap"),
    ("This work is in the public domain", "public-domain"),
    ("Some rights reserved", "some-reserved"),
    ("may not be published, broadcast, rewritten, or redistributed", "no-reproduction"),
    ("For personal and non-commercial use only", "non-commercial"),
    ("without the prior written permission of the publisher", "permission"),
    ("but WITHOUT ANY WARRANTY", "warranty"), ("SPDX-License-Identifier: MIT", "mit"),
])
def test_license_notices_in_real_wordings(notice, label):
    assert label in scan(notice)[5].split(",")


def test_the_web_server_is_not_a_license():
    assert scan("restart apache2 now")[5] == ""


def test_classifiers_learn_and_accept_odd_rows(spark, docs):
    chance = random.Random(2)
    rows = [(i, " ".join(chance.choices(["der", "und", "nicht"] if i % 2 else ["the", "of", "and"],
                                        k=20)) + "!!!" * (i % 3 == 0), "de" if i % 2 else "en", "s", 1)
            for i in range(300)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = identify_language(table, F.col("doc_id") < 200).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] for r in found if r.doc_id >= 200)
    odd = {r.doc_id: r.lang_pred for r in identify_language(docs, F.lit(True)).collect()}
    assert set(odd.values()) == {"und"}
    labels = table.filter("doc_id < 200").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int")
                                                 .alias("quality"))
    assert all(r.keep == (r.doc_id % 3 > 0) for r in score_quality(table, labels).collect())
    assert score_quality(docs, labels.limit(0)).filter("keep").count() == docs.filter(
        "text <> ''").count()


def test_classifiers_learn_from_whole_texts(spark):
    chance = random.Random(8)
    # made up for the test: all texts begin alike, and only their second half tells them apart
    rows = [(i, "12 " * 8000 + " ".join(chance.choices(
        ["der", "und", "das"] if i % 2 else ["the", "off", "and"], k=6000)),
        "de" if i % 2 else "en", "s", 1) for i in range(120)]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("source", F.lit("s")).repartition(4)
    found = identify_language(table, F.col("doc_id") < 90).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] for r in found)
    table = table.withColumn("lang", F.lit("x"))
    labels = table.filter("doc_id < 90").select("doc_id", (F.col("doc_id") % 2).cast("int")
                                                .alias("quality"))
    assert all(r.keep == (r.doc_id % 2 > 0) for r in score_quality(table, labels).collect())


def test_empty_tables(spark, tokenizers):
    empty = spark.createDataFrame([], SCHEMA)
    for result in (join_similar(empty), remove_repeats(empty), fingerprint_documents(empty),
                   scan_licenses(empty), identify_language(empty, F.lit(True)),
                   pack_documents(empty, f"{tokenizers}/byte_bpe_50k.json")):
        assert result.count() == 0


def test_words_of_any_characters_are_encoded_as_by_the_library(tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/word_bpe_49k.json"
    with open(path, encoding="utf-8") as file:
        encoder = WordBpe(file.read())
    library, chance = Tokenizer.from_file(path), random.Random(7)
    characters = [chr(c) for c in range(1, 0x34000) if not 0xD800 <= c < 0xE000]
    texts = ["\u0eb8\u08ca", "\u0c3c\u0c4d", "\u039f\u03a3 \u0130"]
    texts += ["".join(chance.choices(characters[:size], k=20)) for size in (0x1000, 0x33000)
              for _ in range(2000)]
    for text in texts:
        assert memoryview(encoder.encode(text)).cast("I").tolist() == library.encode(
            text, add_special_tokens=False).ids


def test_notices_inside_others_are_found_in_any_order():
    chance = random.Random(8)
    for _ in range(300):
        kept, seen = Intervals(), []
        for _ in range(30):
            start = chance.randrange(20)
            end = start + chance.randrange(1, 10)
            inside = any(a <= start and end <= b for a, b in seen)
            assert kept.add(start, end) == (not inside)
            seen.append((start, end))

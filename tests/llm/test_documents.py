"""Corpus operators on small made-up texts, against plain-Python versions of the same rules."""

import os
import re

import pytest

import corpus_pipeline
from topiclake.llm import byte_bpe, decontamination, language_mixture, licences, near_duplicates, toxicity

DOCS = "doc_id long, text string, lang string, key string, part int"


def _docs(spark, texts, lang=None):
    return spark.createDataFrame([(i, t, lang, "x", 1) for i, t in enumerate(texts)], DOCS)


def _words(start, n):
    # made-up words
    return " ".join(f"w{i * 7919 % 100003}" for i in range(start, start + n))


def _groups(texts, n, percent):
    """Smallest linked index per text, comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_near_duplicates_equal_all_pairs(spark):
    base = _words(0, 120)
    edited = [base.replace(base.split()[k], "changed", 1) for k in (10, 40, 70, 100)]
    chain = [_words(1000 + k * 6, 100) for k in range(8)]
    texts = [base, None, "", " \t", "One two", "one  TWO", "one", *edited, base.upper(), *chain, _words(5000, 3000), "é É"]
    rows = near_duplicates.near_duplicate_groups(_docs(spark, texts), n=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == _groups(texts, 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert near_duplicates.near_duplicate_groups(_docs(spark, texts).limit(0)).count() == 0


def test_large_families_equal_all_pairs(spark, monkeypatch):
    """Many near copies of one text, some of which only others link to it, and copies too far apart to link."""
    monkeypatch.setattr(near_duplicates, "PART_CLASSES", 8)
    base, texts = _words(0, 150).split(), []
    for k in range(60):
        edited = list(base)
        for place in range(k % 7):
            edited[(k * 37 + place * 29) % 150] = f"changed{k}"
        texts.append(" ".join(edited))
    texts += [" ".join(_words(0, 150).split()[k:] + _words(9000, k).split()) for k in range(0, 60, 3)]
    expected = _groups(texts, 4, 80)
    assert 1 < len({root for _, root in expected.values()}) < len(texts)
    rows = near_duplicates.near_duplicate_groups(_docs(spark, texts), n=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected


def test_benchmark_leaks_finds_exact_and_edited_copies(spark):
    items = [(1, _words(0, 30)), (2, _words(200, 40)), (3, None), (4, ""), (5, "two words"), (1, _words(0, 30))]
    words = items[1][1].split()
    words[7], words[20] = "replaced", "other words"
    texts = [_words(900, 200) + "\n" + items[0][1].upper() + ". " + _words(3000, 50), " ".join(words), _words(7000, 300),
             "two words", None, ""]
    found = decontamination.benchmark_leaks(_docs(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    rows = {(r.doc_id, r.item_id): r.score for r in found.collect()}
    assert set(rows) == {(0, 1), (1, 2), (3, 5)}
    assert rows[0, 1] == rows[3, 5] == 1.0 and 0.8 < rows[1, 2] < 1.0


def test_benchmark_leaks_equal_aligning_all_pairs(spark):
    """Made-up items edited in several regular ways, beside an everyday phrase that all documents hold."""
    import pyarrow as pa
    phrase = "once upon a time there was"
    items = [f"{phrase} {_words(k * 100, 12 + 3 * k)}" for k in range(8)] + ["single", "x y"]
    edits = [lambda i, w: [w], lambda i, w: ["new"] if i % 3 == 2 else [w], lambda i, w: ["new"] if i % 4 == 1 else [w],
             lambda i, w: [w, "new"] if i % 3 == 0 else [w], lambda i, w: [] if i % 4 == 3 else [w],
             lambda i, w: ["new"] if i % 2 else [w]]
    texts = [f"{phrase} {_words(20_000 + 50 * n, 30)} " + " ".join(x for i, w in enumerate(item.split()) for x in edit(i, w))
             for n, (item, edit) in enumerate((item, edit) for item in items for edit in edits)]
    words, rows = decontamination._words(pa.array(texts + items))
    words = [words[a:b] for a, b in zip(rows[:-1], rows[1:])]
    # Items of one or two words match exactly.
    least = [len(item) * (1 + (len(item) < 3)) for item in words[len(texts):]]
    expected = {(d, i) for d in range(len(texts)) for i in range(len(items))
                if decontamination.align(words[d], words[len(texts) + i])[0] >= least[i]}
    found = decontamination.benchmark_leaks(_docs(spark, texts), spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(expected) > 40


def test_alignment_scores_gaps_and_mismatches():
    import numpy as np
    item = np.arange(10, dtype=np.uint64)
    assert decontamination.align(np.arange(10, dtype=np.uint64), item) == (20, 10)
    assert decontamination.align(np.delete(item, 5), item)[0] == 17
    assert decontamination.align(np.insert(item, 5, 99), item)[0] == 19
    assert decontamination.align(np.array([50, 51], np.uint64), item) == (0, 0)


def test_byte_bpe_equals_tiktoken_and_round_trips(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = byte_bpe.default_ranks()
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(path),
                                  special_tokens={})
    texts = ["Hello  world\n\n it's", None, "", "😀 ñandú 的 ́e", "a" * 3000, "  \t x", "<|endoftext|>", "don't 123"]
    encoded = byte_bpe.encode_texts(_docs(spark, texts), path)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert {i: r.ids for i, r in rows.items()} == {i: reference.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert all(len(r.ids) == len(r.starts) == len(r.ends) for r in rows.values())
    plain = {r.doc_id: r.ids for r in byte_bpe.encode_texts(_docs(spark, texts), path, offsets=False).collect()}
    assert plain == {i: r.ids for i, r in rows.items()}
    decoded = {r.doc_id: r.text for r in byte_bpe.decode_texts(encoded, path).collect()}
    assert decoded == {i: t or "" for i, t in enumerate(texts)}


def test_languages_on_held_out_texts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = language_mixture.document_languages(spark, folder).toPandas()
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").toPandas()
    held = rows[rows.held_out].merge(truth, on="doc_id")
    assert len(held) > 100 and (held.lang == held.lang_pred).mean() > 0.97


def test_language_mixture_and_texts_without_letters(spark):
    # two made-up languages with letters of their own
    model = language_mixture.fit_languages(_docs(spark, ["abab baba abba " * 20], "aa").union(
        _docs(spark, ["xyxy yxyx xyyx " * 20], "xx")).union(_docs(spark, [None], "aa")))
    texts = ["abba baba " * 10 + "xyyx xyxy " * 5, "baba", None, "", "12 !?"]
    rows = {r.doc_id: r for r in language_mixture.identify_languages(_docs(spark, texts), model).collect()}
    assert rows[0].lang_pred == "aa" and abs(rows[0].score - 2 / 3) < 0.05 and set(rows[0].proportions) == {"aa", "xx"}
    assert [rows[i].lang_pred for i in range(1, 5)] == ["aa", "und", "und", "und"]


def test_toxic_terms_misspelt_and_quoted(spark):
    # made-up insults and labels
    rows = [(i, f"{_words(i * 9, 8)} {'blockhead' if i % 2 else 'table'} {_words(i * 9 + 50000, 8)}", i % 2)
            for i in range(120)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert lexicon.terms == ["blockhead$"]
    texts = ["you blockhead", "you blokhead", "he wrote \"you blockhead\" there", "a table", None, "", "block head"]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(_docs(spark, texts), lexicon).collect()}
    assert scores[0] > scores[1] > scores[2] > scores[3] == scores[4] == scores[5] == scores[6]
    assert scores[1] >= 0.7 and scores[3] <= 0.5
    empty = toxicity.learn_lexicon(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    assert empty.terms == [] and toxicity.score_toxicity(_docs(spark, texts), empty).count() == len(texts)


def test_licences_own_and_inherited(spark):
    mit = licences.TEMPLATES[4][1]
    files = [(1, "a/LICENSE", mit), (2, "a/b/c/x.py", "print(1)"), (3, "a/b/y.py", "# Licensed under the Apache License, "
             "Version 2.0.\nprint(2)"), (4, "z/x.py", "none here"), (5, "a/b/COPYING.txt", "Licensed under CC BY 4.0."),
             (6, None, None), (7, "a/w.py", ""), (2, "a/b/c/x.py", "print(1)")]
    rows = licences.scan_licences(spark.createDataFrame(files, "file_id long, path string, text string")).collect()
    assert len(rows) == len(files)
    assert {r.file_id: (r.licence, r.inherited_from) for r in rows} == {
        1: ("MIT", None), 2: ("CC-BY-4.0", "a/b"), 3: ("Apache-2.0", None), 4: (None, None), 5: ("CC-BY-4.0", None),
        6: (None, None), 7: ("MIT", "a")}


def test_licences_of_whole_texts_relatives_and_running_text(spark):
    whole = {licence: text for licence, text in licences.TEMPLATES if len(text) > 800}
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} General "
              "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
              "option) any later version.")
    # made-up owners and sentences around real licence texts
    texts = [(licence, f"{licence} of example\nCopyright 2020 A. Author\n\n{text}") for licence, text in whole.items()] + [
        ("BSD-3-Clause", whole["BSD-3-Clause"].replace("the copyright holder nor", "the example authors nor")),
        ("LGPL-3.0", header.format("Lesser")), ("AGPL-3.0", header.format("Affero")), ("GPL-3.0", header.format("")),
        ("MIT", f"{_words(0, 40)} and all of it is released under the MIT License, {_words(90, 40)}"),
        ("MPL-2.0", "// SPDX-License-Identifier: MPL-2.0\nint x;"), ("CC-BY-SA-4.0", "Text is available under CC BY-SA 4.0."),
        (None, "She works at the MIT in a group on software."), (None, "Released under the Example License.")]
    assert {"Apache-2.0", "BSD-2-Clause", "MIT", "GPL-3.0", "LGPL-3.0", "CC0-1.0"} <= set(whole)
    rows = licences.scan_licences(spark.createDataFrame([(i, f"d{i}/x", t) for i, (_, t) in enumerate(texts)],
                                                        "file_id long, path string, text string")).collect()
    assert {r.file_id: r.licence for r in rows} == {i: licence for i, (licence, _) in enumerate(texts)}


def test_short_terms_and_stems_match_misspelt_but_not_as_ordinary_words(spark):
    # made-up insults and labels; "glorp" varies its endings, and "snub" is an ordinary word near "snib"
    toxic = ["snib", "snib", "glorp", "glorpy", "glorps", "glorpish"]
    rows = [(i, f"{_words(i * 9, 8)} {toxic[i // 2 % 6] if i % 2 else 'snub'} {_words(i * 9 + 50000, 8)}", i % 2)
            for i in range(400)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert lexicon.terms == ["glorp", "snib$"]
    texts = ["a snab", "a glorb", "a gorpish", "a snub", "a snibbet"]
    found = {r.doc_id: r.terms for r in toxicity.score_toxicity(_docs(spark, texts), lexicon).collect()}
    assert found == {0: ["snib"], 1: ["glorp"], 2: ["glorp"], 3: [], 4: []}


def test_quotations_are_paired_over_the_whole_text():
    # made-up sentences; X marks quoted places, O others
    filler = "some more words " * 20
    texts = [f'He said "{filler} X {filler}" and O left, "X" he said. O', f"“{filler}\n{filler} X” O", '"X\n\n"X again" O "X"',
             'a 5" pipe O and "X" O', '"never closed O\nthen O and "X" O', "„X“ O „X” O «X» O « X » O »X« O",
             "don’t O ‘X isn’t X’ O", '("X") O, "“X” X" O', 'O "X."', "“X ‘X’ X” O", 'O " X " O']
    for text in texts:
        spans = toxicity.quoted_spans(text)
        assert spans == sorted(spans)
        for found in re.finditer("[XO]", text):
            assert any(a < found.start() < b for a, b in spans) == (found.group() == "X"), (text, found.start())


def test_insults_in_long_quotations_weigh_less(spark):
    # made-up insult in made-up text
    lexicon = toxicity.Lexicon(["blockhead$"], [6.0], -2.0)
    texts = [f'"{_words(0, 40)} blockhead {_words(50, 40)}" he read', f'"{_words(0, 40)}" blockhead "{_words(50, 40)}"']
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(_docs(spark, texts), lexicon).collect()}
    assert scores[0] < 0.5 < 0.9 < scores[1]


def test_terms_spoken_about_weigh_less_than_insults(spark):
    # made-up insult in made-up sentences; the first five speak about the word
    lexicon = toxicity.Lexicon(["blockhead$"], [6.0], -2.0)
    texts = ["The word blockhead is an insult that the article explains.", "Blockhead: an old term.", "The meaning of blockhead",
             "Das Schimpfwort blockhead ist alt.", "Le mot blockhead est rare.",
             "You blockhead", "You are a blockhead in every sense of the word", "In other words. A blockhead! Insults follow.",
             "What a blockhead", f"The word is here {_words(0, 8)} blockhead", "swords blockhead"]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(_docs(spark, texts), lexicon).collect()}
    assert [scores[i] > 0.7 for i in range(len(texts))] == [False] * 5 + [True] * 6


def test_stems_that_clean_texts_use_once_need_repetition(spark):
    # made-up labels: toxic texts use words on "glorp" three times, one clean text in fifty once
    def text(i):
        uses = ["glorpa", "glorpen", "glorpish"] if i % 4 == 0 else ["glorpa"] if i % 50 == 1 else []
        return " ".join([_words(i * 20, 6), *(f"{use} {_words(i * 20 + 6 + 3 * k, 3)}" for k, use in enumerate(uses))])
    rows = [(i, text(i), int(i % 4 == 0)) for i in range(1000)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert lexicon.terms == ["glorp"] and lexicon.weights[0] < 1 < 4 < lexicon.repeated[0]
    texts = ["a glorpa here", "a glorpa and a glorpen here", "glorpa glorpa"]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(_docs(spark, texts), lexicon).collect()}
    assert scores[0] < 0.5 < 0.9 < scores[1] == scores[2]


def test_benchmark_leaks_finds_every_copy_with_each_fourth_word_replaced(spark):
    # made-up items and edits
    items = [(i, _words(i * 50, 16 + i % 15)) for i in range(120)]
    texts = [" ".join("other" if k % 4 == i % 4 else word for k, word in enumerate(text.split())) for i, text in items]
    found = decontamination.benchmark_leaks(_docs(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i, _ in items}


def test_benchmark_leaks_in_scripts_without_spaces_and_other_typography(spark):
    # made-up questions
    items = [(1, "哪一座城市是这个国家的首都和最大的港口"), (2, "เมืองหลวงของประเทศนี้คือเมืองใด"),
             (3, "Which of the town's \"oldest\" bridges - north or south - wasn't rebuilt?")]
    texts = [f"问题：{items[0][1]}？答案", f"ถาม {items[1][1]} ตอบ", "Which of the town’s “oldest” bridges—north or south—wasn’t rebuilt?"]
    found = decontamination.benchmark_leaks(_docs(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.score) for r in found.collect()} == {(0, 1, 1.0), (1, 2, 1.0), (2, 3, 1.0)}


def test_pipeline_keeps_texts_in_several_known_languages(spark):
    # made-up languages with letters of their own; the last text is in none of them
    words = {"aa": "abab baba abba ", "xx": "xyxy yxyx xyyx ", "mm": "mnmn nmnm mnnm "}
    learnt = [(i, text * 200, lang, "x", 1) for i, (lang, text) in enumerate(words.items())]
    mixed = words["aa"] * 8 + words["xx"] * 6 + words["mm"] * 6
    docs = spark.createDataFrame([*learnt, (10, mixed, None, "x", 1), (11, "12 !?", None, "x", 1),
                                  (12, "kqkq qkqk kqqk " * 9, None, "x", 1)], DOCS)
    kept = corpus_pipeline.drop_unknown_language(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 10}

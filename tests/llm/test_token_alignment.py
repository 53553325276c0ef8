"""Token alignment against a plain comparison of every pair of tokens."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from topiclake.llm import token_alignment as alignment
from topiclake.llm.byte_bpe import byte_characters

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATHS = os.path.join(FOLDER, alignment.BYTE_FILE), os.path.join(FOLDER, alignment.PIECE_FILE)


def all_pairs(text):
    """Groups as text, and the linked pairs of ids, by comparing all tokens of a whole text."""
    import sentencepiece
    import tokenizers

    a, b = tokenizers.Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    letters = {c: bytes([i]) for i, c in enumerate(byte_characters())}
    ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
    ids_b = b.encode(text) if text else []
    parts_a = [b"".join(letters[c] for c in a.id_to_token(i)) for i in ids_a]
    parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
               else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not text or not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
        return [], [], "", []
    ends_a, ends_b = np.cumsum([*map(len, parts_a)]).tolist(), np.cumsum([*map(len, parts_b)]).tolist()
    links = [(x, y) for x, e, p in zip(ids_a, ends_a, parts_a) for y, f, q in zip(ids_b, ends_b, parts_b)
             if max(e - len(p), f - len(q)) < min(e, f)]
    groups, start = [], 0
    for end in sorted({*ends_a} & {*ends_b}):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= end)
                               for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))))
        start = end
    return ids_a, ids_b, ";".join(groups), links


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.integers(1, 9))
def test_pieces_of_any_size_give_all_overlaps(a, b, size):
    a, b = np.array(sorted(a | {61})), np.array(sorted(b | {61}))
    starts_a, starts_b = np.append(0, a[:-1]), np.append(0, b[:-1])
    expected = [(i, j) for i in range(len(a)) for j in range(len(b)) if max(starts_a[i], starts_b[j]) < min(a[i], b[j])]
    left, right, groups = alignment.overlaps(a, b, size)
    assert list(zip(left, right)) == expected and groups.tolist() == sorted({*a.tolist()} & {*b.tolist()})
    cuts = alignment.merge_cuts(a, b, size)
    assert set(np.diff(cuts[0] + cuts[1])[:-1]) <= {size}


TEXTS = ["The tokenizer's words, aligned.", "The tokenizer's words, aligned.", None, "", " ", "  two  spaces \n and lines\n",
         "été 漢字かな 🙂🙂 naïve\tcafé au lait", "a▁b holds the piece mark", "<|endoftext|> <s> <0x41> 3.14159",
         "x" * 3000 + " " + "漢" * 500, "nul \0 byte", "\x1c x \x85 y", "trailing space ", "ｆｕｌｌ width ﬁ ligature"]


@pytest.mark.skipif(not FOLDER, reason="needs public tokenizer files")
def test_documents_equal_all_pairs(spark, scratch, monkeypatch):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)] + [(0, TEXTS[0], "repeated")]
    spark.createDataFrame(rows, "doc_id long, text string, pair string").repartition(3).write.parquet(
        f"{scratch}/documents.parquet")
    models = [(i, *all_pairs(text)) for i, text, _ in rows]
    documents = Counter(link for *_, links in models for link in set(links))
    best = {}
    for (a, _), n in documents.items():
        best[a] = max(best.get(a, 0), n)
    expected = Counter()
    for i, a, b, groups, links in models:
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        expected[(i, len(a), len(b), groups.count("|"), len(links), sum(documents[x] == best[x[0]] for x in links),
                  sum(documents[x] for x in links), digest)] += 1
    assert Counter(map(tuple, alignment.document_alignments(spark, scratch).collect())) == expected

    aligned = alignment.align_texts(spark.read.parquet(f"{scratch}/documents.parquet"), *PATHS).selectExpr(
        "*", "monotonically_increasing_id() as row")
    counts = alignment.pair_documents(aligned, alignment.load(*PATHS).width)
    for frequent in (1, 40):  # most pairs are joined, then some
        scores = alignment.score_links(aligned, counts, frequent).collect()
        assert Counter((r.n_best, r.count_sum) for r in scores) == Counter(
            n for key, times in expected.items() for n in [key[5:7]] * times)


@pytest.mark.skipif(not FOLDER, reason="needs public tokenizer files")
def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert alignment.document_alignments(spark, scratch).count() == 0

"""Alignment of two tokenizers, compared with libraries that read whole texts."""

import hashlib
from collections import Counter, defaultdict
from functools import reduce

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.alignment import Aligner, align_tokens, compose, digest_groups, score_links
from ledgerline.llm.batches import tokenizer_file

SCHEMA = "doc_id long, text string, row string"
# Texts made up for the test.
TEXTS = [
    "The quick brown fox's tail, 12345 times.\n\nAnd  again: naïve café 漢字かな交じり文。 🦊 end", "", None, " ", "a", "\n",
    "a literal ▁ can't be told from a space", "<|endoftext|> written out, and </s> and <0x41> too",
    "no-spaces-" * 40, "漢字" * 90, "ab" * 200, "The quick brown fox jumps.", "The quick brown fox jumps.", "\tx\r\n  y  ",
]


def token_bytes(tokenizer, model):
    """The bytes of every id in both vocabularies, from how the libraries write them."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    a = {i: bytes(letters[c] for c in token) for token, i in tokenizer.get_vocab().items() if i < 50256}
    b = {i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
         else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.vocab_size())}
    return a, b


def expected(texts):
    """Every pair of tokens compared by their byte ranges, one text at a time."""
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    a_bytes, b_bytes = token_bytes(tokenizer, model)
    rows, links, documents = [], [], Counter()
    for text in texts:
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        if not text or not (b"".join(a_bytes[i] for i in a) == b"".join(b_bytes[i] for i in b) == (" " + text).encode()):
            a = b = []
        spans = []
        for ids, known in ((a, a_bytes), (b, b_bytes)):
            at, found = 0, []
            for i in ids:
                found.append((at, at := at + len(known[i]), i))
            spans.append(found)
        links.append([(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e])
        documents.update(set(links[-1]))
        shared = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        written = ";".join("|".join(",".join(str(i) for _, e, i in found if low < e <= high) for found in spans)
                           for low, high in zip([0, *shared], shared))
        rows.append([len(a), len(b), len(shared), len(links[-1]), written and hashlib.sha256(written.encode()).hexdigest()])
    best = defaultdict(int)
    for (i, _), n in documents.items():
        best[i] = max(best[i], n)
    return [tuple(row[:4] + [sum(documents[x] == best[x[0]] for x in own), sum(documents[x] for x in own), row[4]])
            for row, own in zip(rows, links)]


@pytest.mark.parametrize("size, most", [(65_536, 4_000_000), (7, 4_000_000), (50, 40)])
def test_alignment_equals_a_plain_comparison_of_all_tokens(spark, size, most):
    """Also where texts are read in short ranges, and where links are looked up in several passes."""
    documents = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], SCHEMA)
    aligned = align_tokens(documents, size=size)
    got = digest_groups(aligned).join(score_links(aligned, most=most), "row").orderBy("doc_id").select(
        "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
    assert [tuple(row) for row in got] == expected(TEXTS)


def test_fragments_compose_in_any_order():
    aligner = Aligner(tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    text = (TEXTS[0] + " ") * 5
    parts = [aligner.fragment(*where) for _, *where in aligner.ranges(text, 9)]
    assert any(len(p.shared) and p.b_ends[0] < p.shared[0] for p in parts)  # some have an open prefix
    assert any(len(p.shared) and p.a_ends[-1] > p.shared[-1] for p in parts)  # and some an open suffix
    whole = aligner.text(text)
    left = reduce(compose, parts)
    right = reduce(lambda late, early: compose(early, late), reversed(parts))
    for found in (left, right):
        assert [x.tolist() for x in found[:5]] == [x.tolist() for x in whole[:5]] and found.exact


def test_an_empty_table_has_no_alignment(spark):
    aligned = align_tokens(spark.createDataFrame([], SCHEMA))
    assert digest_groups(aligned).join(score_links(aligned), "row").count() == 0


def test_rows_without_id_and_repeated_rows_stay(spark):
    documents = spark.createDataFrame([(None, "one text", ""), (1, "one text", ""), (1, "one text", "")], SCHEMA)
    aligned = align_tokens(documents, size=4)
    got = digest_groups(aligned).join(score_links(aligned), "row")
    assert sorted((row.doc_id or 0, row.count_sum) for row in got.collect()) == [(0, 6), (1, 6), (1, 6)]
    assert got.filter(F.col("doc_id").isNull()).count() == 1

"""The stages from raw documents to training sequences."""

import pytest

from corpus_pipeline import keep_known_languages, run
from ledgerline.llm.simhash import text_fingerprint


@pytest.mark.parametrize("lang", [None, "und"])
def test_corpus_without_languages_keeps_its_texts(spark, lang):
    rows = [(1, "some words", lang), (2, "слово", lang), (3, "12 !", lang), (4, None, lang)]
    kept = keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(tuple(r) for r in kept.collect()) == rows[:2]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_go_through_all_stages(spark, tmp_path):
    """Of made-up texts, one of each group stays; those without letters go, and all others are packed."""
    words = {"en": "the lamp stood quietly beside an open window while rain fell over grey roofs",
             "de": "die Lampe stand still neben einem offenen Fenster und Regen fiel auf graue Dächer"}
    rows = [(i, " ".join(text.split()[i % 5:] * (2 + i // 2)) + f" {i} {lang}{i}", lang, "web", 1)
            for i, (lang, text) in enumerate(list(words.items()) * 20)]
    rows += [(100, None, "en", "web", 0), (101, "", "en", None, 0), (102, "12 34 !", None, "web", 7),
             (103, rows[0][1].upper(), "en", "web", 1), (104, "write to someone@example.com " * 600, None, "web", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    packed = run(spark, str(tmp_path)).collect()
    prints = {}
    for doc_id, text, *_ in rows:
        if text and any(c.isalpha() for c in text):
            prints.setdefault(text_fingerprint(text), doc_id)
    alone = {d for p, d in prints.items() if all(p == q or ((p ^ q) % 2**64).bit_count() > 3 for q in prints)}
    ids = {row.doc_id for row in packed}
    assert alone <= ids <= set(prints.values()) and {0, 104} <= ids
    assert len([row for row in packed if row.doc_id == 104]) > 1
    filled = {}
    for row in packed:
        filled.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in filled.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 2048


def test_an_empty_corpus_gives_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).count() == 0

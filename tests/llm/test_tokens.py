"""Token ids against the tokenizers library, and packing against best-fit decreasing."""

import random
import zlib
from bisect import bisect_left, insort

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm.batches import tokenizer_file
from ledgerline.llm.encoding import decode_documents, encode_documents, encode_text
from ledgerline.llm.packing import pack_documents, plan_sequences
from ledgerline.llm.vocabularies import byte_vocabulary, word_vocabulary

ALPHABET = [*"aabcdeéñ'''stremvl  \n\t\x1c\x85　Σßİ123٣,.;!_-😀中文́", "<|endoftext|>", "'re", "the", "ing", " of", "    "]


def odd_texts(count, most):
    draw = random.Random(5)
    for i in range(count):
        letters = draw.choices(ALPHABET, k=draw.randint(1, 8)) if i % 2 else ALPHABET
        yield "".join(draw.choices(letters, k=draw.randint(0, most)))


def test_joined_parts_have_the_ids_of_the_whole():
    path = tokenizer_file("byte_bpe_50k.json")
    known, library = byte_vocabulary(path), Tokenizer.from_file(path)
    for size, text in zip([20, 60, 300] * 700, odd_texts(2100, 700)):
        assert encode_text(known, text, size).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_word_ids_equal_the_librarys():
    path = tokenizer_file("word_bpe_49k.json")
    known, library = word_vocabulary(path), Tokenizer.from_file(path)
    for text in odd_texts(4000, 60):
        assert np.frombuffer(known.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_round_trip_of_short_long_and_repeated_texts(spark):
    draw = random.Random(6)
    long = "".join(draw.choices("abcdefgh", k=5000))
    rows = [(1, None), (2, ""), (3, long), (3, long), (None, long + " end"), (4, "plain text")]
    frame = spark.createDataFrame([(*r, [7], 0) for r in rows], "doc_id long, text string, ids array<int>, place int")
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    got = decode_documents(encode_documents(frame, size=300)).collect()
    want = sorted((str(i), library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in rows)
    assert sorted((str(r.doc_id), r.ids, r.text) for r in got) == want
    assert encode_documents(frame.limit(0)).count() == 0


def best_fit(lengths, capacity):
    rooms, count = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, length)
        room = rooms.pop(at) if at < len(rooms) else capacity
        count += room == capacity
        if room > length:
            insort(rooms, room - length)
    return count


@pytest.mark.parametrize("low,high,count", [(1, 2048, 300), (1, 2048, 3000), (300, 1400, 1000), (1100, 2047, 200), (7, 8, 5000), (1, 2048, 0)])
def test_plans_use_every_piece_and_few_sequences(low, high, count):
    lengths = np.random.default_rng(count).integers(low, high, count).tolist()
    counts = {x: lengths.count(x) for x in set(lengths)}
    plan = plan_sequences(counts, 2048)
    used = {}
    for times, held in plan:
        assert times > 0 and sum(held) <= 2048
        for x in held:
            used[x] = used.get(x, 0) + times
    assert used == counts
    assert sum(p.times for p in plan) <= 1.01 * best_fit(lengths, 2048) + 1


def test_packed_pieces_fill_sequences_without_gaps(spark):
    draw = random.Random(7)
    rows = [(i, " ".join(draw.choices(["a", "bee", "sea"], k=draw.choice([0, 3, 40, 130]))), 9) for i in range(300)]
    rows += [(300, None, 9), (None, "x", 9), (5, "same", 9), (5, "same", 9)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(5), capacity=50).collect()
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    want = []
    for doc, text, _ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        want += [(str(doc), i // 50, i, len(ids[i:i + 50]), zlib.crc32(np.array(ids[i:i + 50], "<u4").tobytes())) for i in range(0, len(ids), 50)]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)
    filled = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 50
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0

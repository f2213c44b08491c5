"""Repeated lines, compared with counting all lines in memory."""

import random
from collections import defaultdict

import pytest

from ledgerline.llm.lines import drop_repeated_lines

SCHEMA = "doc_id long, text string, n_lines string"


def plain(rows):
    """All lines counted at once."""
    spaces, upper = " \t\n\x0b\x0c\r", {c: c + 32 for c in range(65, 91)}
    holders = defaultdict(set)
    for doc_id, text, _ in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(spaces).translate(upper)].add(doc_id)
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines
                if len(key := line.strip(spaces).translate(upper)) < 20 or len(holders[key]) < 3 or max(holders[key]) == doc_id]
        yield doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("bits", [27, 8])
def test_repeated_lines_go_as_if_all_were_counted(spark, bits):
    """With filters that hardly ever err, and with small ones that suspect nearly every line."""
    draw = random.Random(5)
    pool = [f"line {i} " + draw.choice("éÉxX漢") * draw.randrange(8, 16) for i in range(60)]
    rows = [(i, "\n".join(draw.choice(["", " ", "\t"]) + draw.choice([str, str.upper])(draw.choice(pool)) + draw.choice(["", "\r", " "])
                          for _ in range(draw.randrange(6))), "") for i in range(150)]
    rows += [(200, None, ""), (201, "", ""), (202, "\n\n", ""), (203, "x" * 100_000, ""), (204, "twice in one text, once kept\n" * 3, ""),
             (205, "exactly 20 character", ""), (206, "EXACTLY 20 CHARACTER", ""), (207, " exactly 20 character ", ""),
             (208, "exactly 19 characte", ""), (209, "exactly 19 characte", ""), (210, "exactly 19 characte", "")]
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(5), bits=bits).collect()
    assert sorted(map(tuple, got)) == sorted(plain(rows))


def test_copies_of_a_row_are_one_document_and_rows_without_id_stay(spark):
    line = "the same long line in every text"
    rows = [(1, line, ""), (1, line, ""), (2, line, ""), (None, line, ""), (None, line, "")]
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert [row.n_dropped for row in got.collect()] == [0] * 5
    more = drop_repeated_lines(spark.createDataFrame([*rows, (3, line, "")], SCHEMA))
    assert sorted((row.doc_id or 0, row.text) for row in more.collect()) == [
        (0, line), (0, line), (1, ""), (1, ""), (2, ""), (3, line)]


def test_an_empty_table_stays_empty(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0

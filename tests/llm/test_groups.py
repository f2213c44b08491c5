"""Near duplicates, neighbours, archives and page texts, each against a brute-force version."""

import base64
import hashlib
import io
import random
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import wrappers
from ledgerline.llm.archives import parse_record, read_archives, read_frames, record, write_archive, write_archives
from ledgerline.llm.lattice import cells, choose_tables, near_duplicate_vectors, nearest_point
from ledgerline.llm.neighbours import nearest_vectors
from ledgerline.llm.simhash import close_pairs, drop_near_duplicates, near_duplicate_groups, text_fingerprint
from ledgerline.llm.wrappers import choose_slots, expression, extract_main_text, main_text, merge, parse, wrapper_of


def test_fingerprints_pair_up_to_the_distance(spark):
    draw = random.Random(1)
    values = {draw.getrandbits(64) for _ in range(40)}
    for value in list(values):
        for flips in (1, 2, 3, 3, 4):
            values.add(value ^ sum(1 << b for b in draw.sample(range(64), flips)))
    values = [v - (1 << 64) * (v >> 63) for v in values]
    pairs = {(r.a, r.b) for r in close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()}
    assert pairs == {(a, b) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(random.Random(2).choices("red green blue black white grey pink".split(), k=300))
    rows = [(5, text, 1), (3, text.upper(), 1), (9, text + " end", 1), (1, None, 1), (2, "\n ", 1), (4, "one two", 1), (4, "one two", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, kept_id int").withColumn("fingerprint", F.lit(1))
    close = (text_fingerprint(text) ^ text_fingerprint(text + " end")).bit_count() <= 3
    got = {(r.doc_id, r.component_id) for r in near_duplicate_groups(frame).collect()}
    assert got == {(5, 3), (3, 3), (9, 3 if close else 9), (1, 1), (2, 1), (4, 4)}
    kept = drop_near_duplicates(frame)
    assert kept.columns == frame.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4] + [9] * (not close)
    assert drop_near_duplicates(frame.limit(0)).count() == 0
    nameless = spark.createDataFrame([(None, text), (None, "one two"), (None, text)], "doc_id long, text string")
    assert sorted(r.text for r in drop_near_duplicates(nameless).collect()) == sorted([text, "one two"])
    assert text_fingerprint(None) == text_fingerprint(" \t") == 0


def test_nearest_lattice_points():
    x = np.random.default_rng(1).normal(0, 2, (500, 8))
    points = nearest_point(x)
    assert ((2 * points) % 1 == 0).all() and (points.sum(1) % 2 == 0).all()
    assert np.sqrt(((x - points) ** 2).sum(1)).max() <= 1 + 1e-9  # no point of space is farther from E8


def test_more_vectors_meet_fewer_strangers_and_no_fewer_pairs():
    draw, chance = np.random.default_rng(8), []
    one, other = draw.normal(size=(2, 4000, 128))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(1, keepdims=True) * one
    close = 0.955 * one + np.sqrt(1 - 0.955**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    for count in (1000, 100_000):
        tables, scale = choose_tables(count, 0.95)
        met, strangers = np.zeros(len(one), bool), 0
        for table in range(tables):
            a, b = cells(one, table, scale), cells(close, table, scale)
            met |= (a[:, :1] == b).any(1) | (b[:, :1] == a).any(1)
            homes, sizes = np.unique(a[:, 0], return_counts=True)
            at = np.searchsorted(homes, a.ravel()).clip(0, len(homes) - 1)
            strangers += np.where(homes[at] == a.ravel(), sizes[at], 0).sum() - len(a)
        assert met.mean() >= 0.97
        chance.append(strangers)
    assert chance[1] < chance[0] / 20
    assert choose_tables(10, 1.0)[0] == 1


VECTORS = "vec_id long, embedding array<float>, row int"


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(30, 64))
    close = np.repeat(centres, 10, 0) + draw.normal(size=(300, 64)) * draw.uniform(0.02, 0.35, (300, 1))
    rows = [(i, v.astype(np.float32).tolist(), 1) for i, v in enumerate(np.vstack([close, draw.normal(size=(500, 64))]))]
    odd = [None, [0.0] * 64, [float("nan")] * 64, [float("inf")] + [1.0] * 63, [None] + [1.0] * 63, [], [1.0, 2.0]]
    return rows + [(1000 + i, v, 1) for i, v in enumerate(odd)]


def test_close_vectors_are_linked(spark, vectors):
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(vectors, VECTORS)).collect()}
    copied = near_duplicate_vectors(spark.createDataFrame(
        [(i + 5000 * n, v, 1) for i, v, _ in vectors for n in range(3)], VECTORS)).collect()
    assert len(copied) == 3 * len(vectors)
    for r in copied:  # three copies of each vector: each link counts three times, and two lead to copies
        one = got[r.vec_id % 5000]
        usable = one.vec_id < 1000 or one.vec_id == 1006
        assert r.n_links == (3 * one.n_links + 2 if usable else 0)
        assert r.component_id == (one.component_id if usable else r.vec_id)
    x = np.array([v for _, v, _ in vectors[:800]], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.95).sum(1) - 1
    found = np.array([got[i].n_links for i in range(800)])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum() > 0
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values()) and len(got) == len(vectors)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(1000, 1007))
    assert near_duplicate_vectors(spark.createDataFrame([], VECTORS)).count() == 0


@pytest.mark.parametrize("relaxation,recall", [(1.0, 1.0), (1.25, 0.95)])
def test_nearest_vectors_equal_brute_force(spark, vectors, relaxation, recall):
    rows = vectors + [(2000, vectors[3][1], 1), vectors[7]]  # a copy under another id, and a repeated row
    frame = spark.createDataFrame(rows, VECTORS)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest_vectors(
        frame, frame.filter("vec_id % 50 = 3"), relaxation=relaxation).collect()}
    ids = np.array([*range(800), 2000])
    x = np.array([v for _, v, _ in vectors[:800]] + [vectors[3][1]], float)
    right = total = 0
    for query in range(3, 800, 50):
        away = np.sqrt(((x - x[query]) ** 2).sum(1))
        best = [i for i in np.lexsort([ids, away]) if ids[i] != query][:10]
        right += sum(got[query, n][0] == ids[i] and np.isclose(got[query, n][1], away[i]) for n, i in enumerate(best, 1))
        total += 10
    assert right >= recall * total


def test_archives_give_every_page_back(spark):
    rows = [(1, "http://a.example/x y", "<p>same</p>", 0), (7, None, "<p>same</p>", 0), (3, "http://b.example", None, 0),
            (4, "b", "", 0), (5, "c", "é" * 70_000, 0), (None, "d", "only", 0)]
    got = {r.page_id: r for r in read_archives(write_archives(
        spark.createDataFrame(rows, "page_id long, url string, html string, digest int"))).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 7), 7: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), None: ("response", None)}
    for page, _, html, _ in rows:
        payload = (html or "").encode()
        assert got[page].payload_bytes == len(payload)
        assert got[page].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert got[5].payload.decode() == "é" * 70_000
    assert read_archives(write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0


def test_damaged_archives_are_refused():
    records = [record(i, "u", b"text %d" % i * 50, i, "2026-01-01T00:00:00Z") for i in range(600)]
    out = io.BytesIO()
    assert write_archive(out, iter(records)) == 600
    assert list(read_frames(io.BytesIO(out.getvalue()))) == records
    with pytest.raises(ValueError):
        list(read_frames(io.BytesIO(out.getvalue()[:-5])))
    with pytest.raises(ValueError):
        list(read_frames(io.BytesIO(b"WARC/1.1")))
    for wrong in (records[0][:-4], records[0].replace(b"text 0", b"text 1", 1), records[0].replace(b"WARC/1.1", b"WARC/9")):
        with pytest.raises(ValueError):
            parse_record(wrong)


PAGE = """<html><head><title>t</title><style>p{{}}</style></head><body><header>Site</header><div class="side-bar sidebar">s</div>
<article><h1>{0} &amp; more</h1><p>First <b>bold</b>
line<p>second<ul><li>x<li>y</ul>{1}<section id="comments"><p>reader</p></section></article><form>f</form><footer>end</footer></body>"""


def test_wrapper_has_slots_repeats_and_options():
    pages = [parse(PAGE.format("One", "")), parse(PAGE.format("Two", "<table><tr><td>cell</table>"))]
    wrapper = merge(*map(wrapper_of, pages))
    text = expression(wrapper)
    assert "<h1>#</>(<p>#</>)+<ul>(<li>#</>)+</>" in text and "(<table>" in text and "</>)?" in text and "<footer>end</>" in text


def test_articles_without_what_is_around_them(spark):
    rows = [(i, f"http://h.example/{i}", PAGE.format(f"Page {i}", "<h2>More</h2><p>third" * (i % 3)), "x") for i in range(12)]
    rows += [(20, None, None, "x"), (21, "http://h.example/21", "", "x"), (22, "http://other.example", "plain < text", "x"),
             (23, "http://h.example/23", "<nav>menu</nav><div><p>no article", "x"), (24, "u", "<p" * 50_000, "x"),
             (25, "deep.example", "<div>x" * 3000, "x")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    for i in range(12):
        assert got[i] == "\n".join([f"Page {i} & more", "First bold line", "second", "x", "y"] + ["More", "third"] * (i % 3))
    assert got[23] == "no article"
    assert got[20] == got[21] == "" and got[22] == "plain < text" and got[25].count("x") == 3000 and 24 in got
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("count", [2, 3, 12, 40])
def test_blocks_of_single_pages_stay(spark, count):
    alone = {1: "<blockquote>quoted</blockquote>", 2: "<table><tr><td>cell</table>"}
    rows = [(i, f"http://plain.example/{i}", f"<div class='top'>Site</div><p>text {i}</p>{alone.get(i, '')}<hr><p>more {i}</p>")
            for i in range(count)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "\n".join([f"text {i}", *{1: ["quoted"], 2: ["cell"]}.get(i, []), f"more {i}"]) for i in range(count)}


@pytest.mark.parametrize("html,text", [
    ('<div class="content-sidebar-wrap"><p>story</div><div class="widget">w</div>', "story"),
    ('<main class="has-sidebar"><p>story</main><p>slogan', "story"),
    ('<article class="no-comments"><p>story</article>', "story"),
    ('<article class="widget"><p>story</article>', "story"),
    ('<form id="page"><p>menu<main><p>story</main></form>', "story"),
    ('<main><p>intro<div class="widget"><article>story</article></div></main>', "intro\nstory"),
    ('<div class="sidebar"><article>story</article></div>', "story"),
    ('<main><article>story</article><ol class="comment-list"><li><article>reader</article></ol></main>', "story"),
    ('<p>story<nav id="site-navigation">menu</nav><div class="cookie-notice-2">cookies</div>', "story"),
])
def test_only_whole_names_set_aside_and_never_the_article(html, text):
    assert main_text(parse(html), None) == text


@pytest.mark.parametrize("depth", [5, 98, 99, 100, 500])
def test_deep_elements_keep_their_place(depth):
    deep = "<div>" * depth + "deep<nav>menu</nav><section class='comments'><p>reader</section>rest" + "</div>" * depth
    assert main_text(parse(f"<div>site</div><article><div>{deep}</div>end</article>"), None).split() == ["deep", "rest", "end"]
    assert main_text(parse(f"site{'<div>' * depth}<main>story</main>{'</div>' * depth}"), None) == "story"


def test_page_that_the_wrapper_cannot_read_gets_its_own():
    assert main_text(parse("<div><p>a</p></div>"), wrapper_of(parse("<ul><li>b</ul>"))) == "a"


@pytest.mark.parametrize("count", [1, 3, 30])
def test_menus_go_by_their_links_and_articles_keep_theirs(spark, count):
    """Made-up pages without an article element; what their menus say differs from page to page."""
    page = ("<body><div class='x'><a href='/a'>Top story {i}</a> <a href='/b'>More on {i}</a></div><div class='y'>"
            "<h1><a href='/self'>Title {i}</a></h1><p>Words about {i}, see <a href='/z'>that</a>.</p>"
            "<p><a href='/only'>A link {i}</a></p><p>The end of a longer text number {i}.<a href='/open'></p><p>Last {i}</p></div></body>")
    rows = [(i, "https://plain.example/", page.format(i=i)) for i in range(count)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {
        i: f"Title {i}\nWords about {i}, see that.\nA link {i}\nThe end of a longer text number {i}.\nLast {i}" for i in range(count)}


@pytest.mark.parametrize("count", [1, 2, 5, 30])
@pytest.mark.parametrize("length", [20, 100, 101, 5000])
def test_notices_of_any_length_go_where_pages_show_them(count, length):
    """Made-up pages without an article element; copies are left out before."""
    notice = ("made-up notice " * length)[:length].strip()
    pages = [parse(f"<div class='x'>{notice}</div><p>words {i}</p><hr><h2>end {i}</h2>") for i in range(count)]
    wrapper = choose_slots(reduce(merge, map(wrapper_of, pages)), count)
    for i, page in enumerate(pages):
        assert main_text(page, wrapper) == "\n".join([notice] * (count == 1) + [f"words {i}", f"end {i}"])


def test_copies_of_a_page_show_no_template(spark):
    rows = [(i, "https://copied.example/", "<h1>Title</h1><p>story</p>" if i else "<h1>Other</h1><p>words</p>") for i in range(40)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: "Title\nstory" if i else "Other\nwords" for i in range(40)}


@pytest.mark.parametrize("longest", [1, 4, 9])
def test_texts_do_not_depend_on_the_longest_group(monkeypatch, longest):
    monkeypatch.setattr(wrappers, "LONGEST_GROUP", longest)
    tags = ["h2", "p", "pre", "blockquote", "table", "ul", "h3"]
    pages = [parse("<div class='x'>site</div>" + "".join(f"<{tag}>{tag} {i} {n}</{tag}>" for n in range(1 + i % 4) for tag in tags))
             for i in range(12)]
    wrapper = choose_slots(reduce(merge, map(wrapper_of, pages)), len(pages))
    for i, page in enumerate(pages):
        assert main_text(page, wrapper).split("\n") == [f"{tag} {i} {n}" for n in range(1 + i % 4) for tag in tags]

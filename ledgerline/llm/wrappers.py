"""The main text of web pages, by a wrapper inferred for each site.

Pages of one host come from few templates. Their element streams are aligned one after the other
into a regular expression without alternatives: elements that some pages lack become optional,
runs of like elements become repeated groups, and texts that differ become slots. A page is then
read with its host's wrapper, and the texts of the slots that belong to its article are kept.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from operator import add

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import ROWS, add_columns
from ledgerline.sources.tables import shared_dir

#: Comments, elements whose content is no text, tags, and text. A tag can't hold another "<" outside
#: of quotes, so that text with many unclosed tags is still read in one pass.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|math|iframe|object|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/<>]*+)((?:[^<>"']|"[^"]*+"|'[^']*+')*+)>|<[!?/a-z][^<>]*+>|[^<]+|<""",
    re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")
HEADING = re.compile(r"h[1-6](\.|$)")

#: Markup inside a line of text, and elements without content.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr output q ruby rb rp rt s "
    "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that end when another of the same group starts beside them.
SIBLINGS = {tag: group for group in ("li", "dt dd", "tr", "td th", "option", "thead tbody tfoot")
            for tag in group.split()}
#: Elements that aren't part of an article, and names in class, id and role that say so. A name of
#: several words counts if it is listed or all of its words are.
ASIDE_TAGS = frozenset(
    "head nav footer aside form button select fieldset menu dialog label legend datalist".split())
ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disclaimer discussion disqus footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice notification pager pagination popup promo promotion recommended related replies reply "
    "search share sharing sidebar side-bar signup social sponsor sponsored subscribe toolbar widget "
    "comment-list comment-section comments-area comments-section main-menu main-nav main-navigation page-footer "
    "related-articles related-posts share-buttons site-footer site-navigation social-links".split())
#: Those that often hold articles of their own, such as readers' comments or teasers of other pages.
LISTS = frozenset(
    "nav footer aside menu comment comments discussion disqus navigation promo promotion recommended related replies "
    "reply sidebar side-bar sponsored comment-list comment-section comments-area comments-section page-footer "
    "related-articles related-posts site-footer".split())
#: Keys of texts that are read on pages without an article of their own.
BESIDE = ("#", "#other")
#: Longest run of different elements that is folded into a group when it repeats. Longer ones are read as
#: optional parts, so that wrappers get longer but texts stay the same.
LONGEST_GROUP = 4
#: Deepest nesting of a wrapper; texts of elements inside are read as parts of the deepest one, with their own place.
DEEPEST = 100
#: The share of a host's different pages that must have the same text for it to be part of the template.
NEARLY_ALL = 0.9
#: Wrappers of up to this many bytes are sent to all tasks; beyond, pages move to their host's wrapper.
MOST_SENT = 64 * 2**20


@dataclass(slots=True)
class Part:
    """An element of a page or wrapper; '#' is text, and '(' a group of elements that repeat together.

    The key of a text also has its place (see ``place_in``). ``text`` is None for a slot, that is,
    The key of a text also has its place (see ``place_in``). A wrapper's ``text`` is a digest if it is
    long (see ``brief``), and None for a slot, that is, where pages have different texts. is on how many pages the part was seen, at least.
    ``length`` and ``linked`` count the characters of its texts on all pages, and those in links.
    """

    key: str
    parts: list[Part] = field(default_factory=list)
    text: str | None = None
    many: bool = False
    maybe: bool = False
    fixed: bool = False
    pages: int = 1
    length: int = 0
    linked: int = 0


@lru_cache(maxsize=10_000)
def place_in(around: str, key: str) -> str:
    """The place of an element's texts, given that of the element around it.

    It is 'article' in an article or main element, 'other' in an article among comments, teasers
    and the like, 'aside' or 'list' (which may hold such articles) in what isn't part of an
    article, and otherwise ''. What is around an article or main element doesn't make it aside.
    """
    tag, *names = key.split(".")
    if tag == "main":
        return "article"
    if tag == "article":
        return "other" if around in ("list", "other") else "article"
    if tag in ("html", "body"):
        names = []
    if around == "list" or tag in LISTS or not LISTS.isdisjoint(names):
        return "list"
    if around == "aside" or tag in ASIDE_TAGS or (tag == "header" and not around) or any(
            name in ASIDE_NAMES or ASIDE_NAMES.issuperset(name.split("-")) for name in names):
        return "aside"
    return around


def parse(html: str) -> Part:
    """The page's block elements and texts. White space in a text is one space; references are decoded."""
    page, pieces = Part("page"), []
    # Each open element's tag, its part (or the deepest one around it) and place; how many are open by tag.
    stack, opened = [("page", page, "")], Counter()
    # The link that is open: how many elements are around it, or 0. It ends with the innermost of them.
    link = linked = 0

    def end_text() -> None:
        nonlocal linked
        if text := " ".join("".join(pieces).split()):
            stack[-1][1].parts.append(Part("#" + stack[-1][2], text=text, length=len(text), linked=linked))
        pieces.clear()
        linked = 0

    for m in TOKEN.finditer(html):
        tag = m[3]
        if tag is None:
            if m[0][0] != "<" or m[0] == "<":
                pieces.append(unescape(m[0]) if "&" in m[0] else m[0])
                link = link if link <= len(stack) else 0
                linked += len(pieces[-1].strip()) if link else 0
            continue
        tag = tag.lower()
        if tag == "br":
            pieces.append(" ")
        elif tag in INLINE:
            if tag == "a":
                link = 0 if m[2] else len(stack)
        elif m[2]:
            end_text()
            last = "" if opened[tag] else tag
            while last != tag:
                last = stack.pop()[0]
                opened[last] -= 1
        else:
            end_text()
            if tag in VOID:
                continue
            last = stack[-1][0]
            if last == "p" or (tag in SIBLINGS and SIBLINGS.get(last) == SIBLINGS[tag]):
                opened[stack.pop()[0]] -= 1
            names = " ".join(a or b or c for a, b, c in NAMES.findall(m[4])).lower().split() if m[4] else ()
            part = Part(".".join([tag, *filter(None, ("-".join(WORD.findall(name)) for name in names))]))
            _, around, place = stack[-1]
            place = place_in(place, part.key)
            if len(stack) < DEEPEST:
                around.parts.append(part)
                around = part
            stack.append((tag, around, place))
            opened[tag] += 1
    end_text()
    return page


def brief(text: str) -> str:
    """What tells a text from others: itself, or its digest if that is shorter."""
    return text if len(text) <= 64 else blake2b(text.encode("utf-8", "replace"), digest_size=32).hexdigest()


def merge(a: Part, b: Part, pages: Callable[[int, int], int] = add) -> Part:
    """One part that stands for both; they have one key.

    ``pages`` is ``add`` for parts of different pages, and ``max`` if they may be of the same ones.
    """
    same = a.text is not None and a.text == b.text
    return Part(a.key, align(a.parts, b.parts, pages), a.text if same else None, a.many or b.many,
                a.maybe or b.maybe, pages=pages(a.pages, b.pages), length=a.length + b.length, linked=a.linked + b.linked)


def align(a: list[Part], b: list[Part], pages: Callable[[int, int], int]) -> list[Part]:
    """One sequence for both: parts that only one of them has become optional."""
    keys, others = [p.key for p in a], [p.key for p in b]
    if keys == others:
        return [merge(x, y, pages) for x, y in zip(a, b, strict=True)]
    merged, i, j = [], 0, 0
    for m in SequenceMatcher(None, keys, others, autojunk=False).get_matching_blocks():
        for part in a[i:m.a] + b[j:m.b]:
            part.maybe = True
            merged.append(part)
        merged += [merge(x, y, pages) for x, y in zip(a[m.a:m.a + m.size], b[m.b:m.b + m.size], strict=True)]
        i, j = m.a + m.size, m.b + m.size
    return fold(merged)


def fold(parts: list[Part]) -> list[Part]:
    """``parts`` with runs that follow one another merged into repeated parts or groups."""
    folded: list[Part] = []
    for part in parts:
        folded.append(part)
        again = True
        while again:
            again = False
            for n in range(1, LONGEST_GROUP + 1):
                last, before = folded[-n:], folded[-2 * n:-n]
                group = folded[-n - 1] if len(folded) > n else None
                if n > 1 and group and group.key == "(" + " ".join(p.key for p in last):
                    group.parts = [merge(x, y, max) for x, y in zip(group.parts, last, strict=True)]
                    del folded[-n:]
                elif [p.key for p in last] == [p.key for p in before]:
                    maybe = all(p.maybe for p in last + before)
                    both = [merge(x, y, max) for x, y in zip(before, last, strict=True)]
                    if n == 1:
                        both[0].many, both[0].maybe = True, maybe
                    else:
                        both = [Part("(" + " ".join(p.key for p in last), both, many=True, maybe=maybe,
                                     pages=max(p.pages for p in both))]
                    folded[-2 * n:] = both
                else:
                    continue
                again = True
                break
    return folded


def wrapper_of(page: Part) -> Part:
    """A page as a wrapper that reads it: like elements in a row are one repeated part."""
    text = None if page.text is None else brief(page.text)
    return Part(page.key, fold([wrapper_of(p) for p in page.parts]), text, length=page.length, linked=page.linked)


def expression(wrapper: Part) -> str:
    """The wrapper as text: <tag>...</> for elements, # for slots, + for repeated and ? for optional parts."""
    inner = "".join(map(expression, wrapper.parts))
    if wrapper.key[0] == "#":
        body = wrapper.text or "#"
    else:
        body = inner if wrapper.key[0] == "(" else f"<{wrapper.key.rstrip('.')}>{inner}</>"
    sign = {(True, True): "*", (True, False): "+", (False, True): "?"}.get((wrapper.many, wrapper.maybe), "")
    return f"({body}){sign}" if sign else body


def _texts(part: Part, around: str = "") -> Iterator[tuple[Part, bool]]:
    """The texts of a wrapper that are read on pages without an article of their own, and whether each is a menu.

    In a menu, over half of what all pages have there is linked. Headings are often links as a whole.
    """
    if part.key in BESIDE:
        yield part, 2 * part.linked > part.length and not HEADING.match(around)
    for p in part.parts:
        yield from _texts(p, around if part.key[0] == "(" else part.key)


def choose_slots(wrapper: Part, pages: int) -> Part:
    """Mark the texts that belong to the template: menus, and texts that are the same on nearly all pages.

    ``pages`` is the number of the host's different pages. Two show a template as well as two thousand
    do, if they differ elsewhere; a single page shows none. Where all pages of a host are nearly the same
    article, what they share can't be told from a template. Texts of a page's own article are never marked.
    """
    texts = list(_texts(wrapper))
    same = [part for part, _ in texts if part.text is not None and part.pages >= NEARLY_ALL * pages]
    for part in same:
        part.fixed = pages > 1 and len(same) < len(texts)
    for part, menu in texts:
        if menu:
            part.fixed, part.text = True, None
    return wrapper


def _read(parts: list[Part], page: list[Part], at: int, found: list[Part]) -> int:
    """Match elements of a page from ``at`` on, add texts but the template's to ``found``, return where it ends."""
    for part in parts:
        while at < len(page):
            if part.key[0] == "(":
                end = _read(part.parts, page, at, found)
                if end == at:
                    break
                at = end
            elif part.key == page[at].key:
                if part.key[0] == "#":
                    if not part.fixed or part.text not in (None, brief(page[at].text)):
                        found.append(page[at])
                elif _read(part.parts, page[at].parts, 0, found) < len(page[at].parts):
                    raise LookupError(part.key)
                at += 1
            else:
                break
            if not part.many:
                break
    return at


def main_text(page: Part, wrapper: Part | None) -> str:
    """The page's article, one line per block. A page that the wrapper can't read gets its own.

    The article is what stands in article or main elements, but for articles among comments and the
    like; on a page without such text, it is all that is neither aside nor part of the template.
    """
    for known in (wrapper, None):
        known = known or choose_slots(wrapper_of(page), 1)
        found: list[Part] = []
        try:
            if _read(known.parts, page.parts, 0, found) == len(page.parts):
                break
        except LookupError:
            continue
    article = [part.text for part in found if part.key == "#article"]
    return "\n".join(article or [part.text for part in found if part.key in BESIDE])


@lru_cache(maxsize=64)
def _load(data: bytes) -> Part:
    return pickle.loads(data)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """host, pages and wrapper for each host of (host, html), from all of its different pages.

    Copies of a page say nothing about what its site's pages share, so they count once.
    Each task aligns its own pages first; a host's partial wrappers are then aligned in two
    steps, so that no task gets more of them than a share of the tasks made.
    """
    schema = "host string, share int, pages long, wrapper binary"

    def rows(found: dict[str | None, tuple[int, Part]], share: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "host": pa.array(list(found), pa.string()), "share": pa.array([share] * len(found), pa.int32()),
            "pages": pa.array([n for n, _ in found.values()], pa.int64()),
            "wrapper": pa.array([pickle.dumps(w) for _, w in found.values()], pa.binary())})

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share, found = TaskContext.get().partitionId() % 32, {}
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                some = batch.slice(start, ROWS)
                for host, html in zip(some["host"].to_pylist(), some["html"].to_pylist(), strict=True):
                    new = wrapper_of(parse(html or ""))
                    count, known = found.get(host, (0, None))
                    found[host] = (count + 1, merge(known, new) if known else new)
                if len(found) > 2000:
                    yield rows(found, share)
                    found = {}
        yield rows(found, share)

    def combine(table: pa.Table) -> pa.Table:
        parts = [pickle.loads(w.as_py()) for w in table["wrapper"]]
        known = parts[0]
        for part in parts[1:]:
            known = merge(known, part)
        count = sum(table["pages"].to_pylist())
        return pa.Table.from_batches([rows({table["host"][0].as_py(): (count, known)}, 0)])

    partial = pages.select("host", "html").distinct().mapInArrow(infer, schema)
    return partial.groupBy("host", "share").applyInArrow(combine, schema).groupBy("host").applyInArrow(
        combine, schema).select("host", "pages", "wrapper")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text, the article of every page of (page_id, url, html).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are left
    out. Each block is a line, in page order. Pages without an article, or null ones, have an
    empty text; pages without a host in their url share a wrapper. Repeated rows stay, and other
    columns are ignored.
    """
    shared_dir(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    wrappers = infer_wrappers(pages).checkpoint()

    def choose(counts: list[int], wrappers: list[bytes]):
        return ((pickle.dumps(choose_slots(pickle.loads(w), n)),) for n, w in zip(counts, wrappers, strict=True))

    def extract(htmls: list[str | None], wrappers: list[bytes]):
        return ((main_text(parse(html or ""), _load(w)),) for html, w in zip(htmls, wrappers, strict=True))

    chosen = add_columns(wrappers, "wrapper binary", choose, "pages", "wrapper", drop=("pages",)).checkpoint()
    if (chosen.agg(F.sum(F.length("wrapper"))).first()[0] or 0) <= MOST_SENT:
        chosen = F.broadcast(chosen)
    return add_columns(pages.join(chosen, "host"), "text string", extract, "html", "wrapper",
                       drop=("html", "wrapper", "host"))

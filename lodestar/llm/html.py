"""Main text of web pages by tag-path ratios.

Text blocks of a page are grouped by their tag path, the block elements from
the root down to the text.  For each path, the mean text length per block and
the mean punctuation per block are fused into one ratio: articles have long,
punctuated blocks, menus and labels short ones.  A block counts as a paragraph
at most, so one very long quote or listing doesn't make the paragraphs around it
look like labels.  The ratio is smoothed over the
path's ancestors, the nearest ones most, so that a heading or a short list inside an article shares in
the article's ratio.  Paths that reach a part of the best ratio are content.

Elements that say by name, class, id or role that they are navigation, adverts,
forms, notices, comments and the like weigh nothing, unless they turn out to be
wrappers: those around the article, the main element or most of the page's long
text are read like any other element.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<name>[A-Za-z][^\s/>]*)(?P<rest>(?:[^=>]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+)>"""
                 r"""|<[!?/][^>]*(?:>|\Z)|<[A-Za-z][^<>]*\Z""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")
SPACE = re.compile(r"\s+")

#: Elements whose text isn't markup.
RAW = {"script", "style", "textarea", "title", "template", "noscript", "iframe", "svg"}
#: Elements within a block of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "input", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}
#: Elements without an end.
VOID = {"area", "base", "col", "embed", "hr", "link", "meta", "param", "source", "track"}
#: Elements that end an open element of the same kind.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
            "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that never hold an article's text.
BOILERPLATE = {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog"}
#: Words in a class, id or role that say the same.
LABELS = {"ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
          "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright", "dialog", "disqus", "footer",
          "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
          "promoted", "related", "replies", "reply", "search", "share", "sharing", "sidebar", "signup", "social",
          "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Labels of what readers write, which is often longer than the article.
REPLIES = {"comment", "comments", "disqus", "replies", "reply"}
#: First words of names that tell what a layout has beside its content, such as ``with-sidebar``.
LAYOUT = {"has", "no", "with", "without"}
#: Characters from which on a block is long text, and from which on much of it outweighs a short article.
LONG, MUCH = 40, 1_000
#: Length of a paragraph; what a block has beyond it says no more about its kind.
PARAGRAPH = 300
#: Characters for each punctuation mark at least; code and tables have more marks than prose.
USUAL = 30
#: Open elements at most, as in browsers; text further inside counts for the last of them.
DEEPEST = 128
#: Part of the best ratio that a path must reach.
THRESHOLD = 0.15


class Element:
    """An open element: ``mark`` is empty, "hidden", "replies" or "boilerplate"."""

    __slots__ = ("name", "mark")

    def __init__(self, name: str, mark: str = ""):
        self.name, self.mark = name, mark


def text_blocks(html: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """Tag path and text of each block in page order, boilerplate elements left out."""
    blocks = [(path, text) for path, text in _all_blocks(html) if not any(e.mark == "hidden" for e in path)]
    wrappers = _wrappers(blocks)
    for path, text in blocks:
        if not any(e.mark and e not in wrappers for e in path):
            yield tuple(e.name for e in path), text


def _all_blocks(html: str) -> Iterator[tuple[tuple[Element, ...], str]]:
    path: list[Element] = []
    text: list[str] = []
    at = beyond = 0

    def block() -> Iterator[tuple[tuple[Element, ...], str]]:
        if text:
            joined = SPACE.sub(" ", unescape("".join(text))).strip()
            text.clear()
            if joined:
                yield tuple(path), joined

    while tag := TAG.search(html, at):
        text.append(html[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name or name in INLINE:
            if name == "br":
                text.append(" ")
            continue
        if name in RAW and not tag["close"]:
            end = re.compile(f"</{re.escape(name)}[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        yield from block()
        if beyond and name not in VOID:
            beyond += -1 if tag["close"] else 1
        elif tag["close"]:
            for depth in range(len(path) - 1, -1, -1):
                if path[depth].name == name:
                    del path[depth:]
                    break
        elif name not in VOID:
            if path and path[-1].name in SIBLINGS.get(name, {"p"}):
                path.pop()
            if len(path) == DEEPEST:
                beyond = 1
                continue
            path.append(Element(name, _mark(name, tag["rest"], path)))
    text.append(html[at:])
    yield from block()


def _mark(name: str, attributes: str, path: list[Element]) -> str:
    if name in ("html", "body"):
        return ""
    found = {key.lower(): value.strip("\"'") for key, value in reversed(ATTRIBUTE.findall(attributes))}
    if name not in ("article", "main"):
        if "hidden" in found:
            return "hidden"
        if name in BOILERPLATE or (name == "header" and not any(e.name in ("article", "main") for e in path)):
            return "boilerplate"
        names = [WORDS.findall(n) for key in ("class", "id", "role") for n in found.get(key, "").split()]
        labels = {word.lower() for words in names if words and words[0].lower() not in LAYOUT for word in words} & LABELS
        if labels:
            return "replies" if labels & REPLIES else "boilerplate"
    return ""


def _wrappers(blocks: list[tuple[tuple[Element, ...], str]]) -> set[Element]:
    """Marked elements around the article, the main element or most of the long text."""
    if not any(e.mark for path, _ in blocks for e in path):
        return set()
    held, around = defaultdict(int), {}  # long text of each element, and the path down to each article
    own = total = 0  # text of unmarked articles and other unmarked long text, and all long text
    stands_open = False
    for path, text in blocks:
        long = len(text) if len(text) >= LONG else 0
        total += long
        article = False
        for depth, element in enumerate(path):
            held[element] += long
            if element.name in ("article", "main"):
                article = True
                around[element] = path[:depth]
        if not any(e.mark for e in path):
            own += len(text) if article else long
            stands_open |= article
    wrappers = set()
    longest = max((e for e in around if e.name == "article"), key=held.__getitem__, default=None)
    for element, path in around.items():
        if element.name == "main" or (element is longest and (not stands_open or 2 * held[element] > total)):
            wrappers.update(e for e in path if e.mark)
    for element, long in held.items():
        if element.mark and 2 * long > total and (
                not own or (element.mark != "replies" and long >= MUCH and long > 3 * own)):
            wrappers.add(element)
    return wrappers


def path_ratios(blocks: list[tuple[tuple[str, ...], str]]) -> dict[tuple[str, ...], float]:
    """The smoothed, fused ratio of each tag path."""
    length, marks, count = defaultdict(int), defaultdict(float), defaultdict(int)
    for path, text in blocks:
        size = min(len(text), PARAGRAPH)
        length[path] += size
        marks[path] += min(len(PUNCTUATION.findall(text)) * size / len(text), size / USUAL)
        count[path] += 1
    fused = {path: length[path] / n * (1 + marks[path] / n) ** 0.5 for path, n in count.items()}
    total, inside = defaultdict(float), defaultdict(int)
    for path, ratio in fused.items():
        for depth in range(len(path) + 1):
            total[path[:depth]] += ratio * count[path]
            inside[path[:depth]] += count[path]
    around = {path: total[path] / inside[path] for path in total}
    smooth = {}
    for path in fused:
        weights = [0.5 ** (len(path) - depth) for depth in range(len(path) + 1)]
        smooth[path] = sum(w * around[path[:depth]] for depth, w in enumerate(weights)) / sum(weights)
    return smooth


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """The article of a page: blocks joined by blank lines, white space in a block made single."""
    blocks = [(_unit(path), text) for path, text in text_blocks(html)]
    # the cells of an article's table are judged together
    units = [(path, " ".join(text for _, text in cells)) if path[-1:] == ("table",) else cell
             for path, own in groupby(blocks, key=lambda block: block[0])
             for cells in [list(own)] for cell in (cells[:1] if path[-1:] == ("table",) else cells)]
    ratios = path_ratios(units)
    least = threshold * max(ratios.values(), default=0)
    return "\n\n".join(text for path, text in blocks if ratios[path] >= least)


def _unit(path: tuple[str, ...]) -> tuple[str, ...]:
    """The path down to a table within an article, or the whole path."""
    inside = min((path.index(name) for name in ("article", "main") if name in path), default=len(path))
    return path[:path.index("table", inside) + 1] if "table" in path[inside:] else path


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every row of ``pages``.

    The whole ``html`` is read.  A null or empty page, and one without an
    article, has an empty text; repeated rows stay; other columns are dropped.
    """
    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(list(map(len, texts)), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    rows = pages.selectExpr("cast(page_id as bigint) page_id", "cast(url as string) url", "cast(html as string) html")
    return rows.mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")

"""The main text of web pages by composite text density.

A page becomes a tree of elements. An element's density is its characters per tag, lowered where much
of the text is in links; the element whose children's densities add up to most is the core of the main
text. The lowest density between it and the page's body sets the threshold by which parts beside it count
as text too, and headings and short paragraphs next to such parts belong to them. Elements that by their
name, class, id or role are navigation, adverts, notices, forms, reader comments and the like are taken
out beforehand, so they add neither density nor text. As such names also describe layouts, an element
with most of the page's text stays whatever it is called.
"""

from __future__ import annotations

import html
import math
import re
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MATH = frozenset("""math semantics annotation annotation-xml mi mo mn ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded
    mphantom mfenced menclose msub msup msubsup munder mover munderover mmultiscripts mprescripts none mtable mtr mtd maction""".split())
INLINE = MATH | frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp
    small span strike strong sub sup time tt u var wbr img br""".split())
RAW = ("script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp", "noembed", "noframes")
ASIDE = frozenset("""nav footer aside button select option datalist dialog menu object svg canvas audio video
    head annotation annotation-xml""".split())
WRAPPERS = frozenset(("form", "fieldset"))  # some sites wrap a whole page in one
HINTS = frozenset("""ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner
    cookie cookies consent gdpr notice notices disclaimer sidebar menu nav navbar navigation breadcrumb breadcrumbs footer
    comment comments disqus replies respond share sharing social related recommended recommendations newsletter subscribe
    signup popup modal overlay login search pagination pager toolbar widget complementary contentinfo alert""".split())
READER_COMMENTS = frozenset("comments comment-list commentlist disqus_thread replies respond".split())
#: Characters outside the reader comments that can be a text of their own, which the comments may outweigh.
SHORT_TEXT = 140
#: Words that say nothing of an element's use. Inside an article, a name counts only if its other words are all in HINTS.
NEUTRAL = frozenset("""box bar button buttons link links list item items block wrap wrapper container inner outer section area unit slot
    articles posts stories top bottom left right""".split())
TOP_HINTS = frozenset("header masthead topbar".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}, "tbody": {"tbody", "thead", "tr", "td", "th"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = frozenset("p ul ol dl blockquote pre table figure".split())
ARTICLES = frozenset(("article", "main"))
#: Of the threshold. On a page with little else, the threshold is the text's own average density, which
#: sections with shorter paragraphs do not reach.
LENIENCE = 0.25
SCOPE = frozenset("ul ol dl table td th body html article main section div".split())
STOPS = SCOPE | {"p"} | frozenset().union(*CLOSES.values())  # where a search for an element to close may end

# A quote counts only where a value begins; elsewhere in a tag it is a character like any other.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)>|<[!?][^>]*>""", re.DOTALL)
_TOKEN_LOOSE = re.compile(r"<(/?)([A-Za-z][^\s/>]*)([^>]*)>")
_HINTED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display:\s*none", re.IGNORECASE)
_WORD = re.compile(r"[a-z]*")
_WORDS = re.compile(r"[a-z]+")
_RAW_END = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in RAW}


class Page:
    """A page's elements in page order (parents before children) and its text by element."""

    def __init__(self, source: str):
        self.tag, self.parent, self.cut, self.last = ["#root"], [0], [False], [0]
        self.hinted: dict[int, bool] = {}  # elements to cut by their names; True: reader comments
        self.texts: list[tuple[int, str | None]] = []  # None: a block begins or ends
        self.inside = [False]  # whether an element lies in an article
        self.places: dict[str, list[int]] = {}  # places in the stack of the open elements, by tag
        self.blocks_at, self.stops_at = [0], [0]  # places of those that are not inline, and of those in STOPS
        stack, at, end = [0], 0, len(source)
        while at < end:
            mark = source.find("<", at)
            if mark < 0:
                mark = end
            if mark > at:
                self.texts.append((stack[-1], source[at:mark]))
            if mark == end:
                break
            token = _TOKEN.match(source, mark) or _TOKEN_LOOSE.match(source, mark)
            if token is None:  # a lone "<", or a tag that the page's end cuts short
                if re.match(r"</?[A-Za-z!?]", source[mark:mark + 3]) and ">" not in source[mark:]:
                    break
                self.texts.append((stack[-1], "<"))
                at = mark + 1
                continue
            at = token.end()
            if token[2] is None:
                continue
            tag = token[2].lower()
            if token[1]:
                self._close(stack, tag)
            elif tag in _RAW_END:
                stop = _RAW_END[tag].search(source, at)
                at = stop.end() if stop else end
            elif tag in VOID:
                if tag == "br":
                    self.texts.append((stack[-1], " "))
                elif tag == "hr":
                    self.texts.append((stack[-1], None))
            else:
                self._open(stack, tag, token[3])
        for node in range(len(self.tag) - 1, 0, -1):
            self.last[self.parent[node]] = max(self.last[self.parent[node]], self.last[node])
        self.in_link = [False]
        for node in range(1, len(self.tag)):
            self.in_link.append(self.tag[node] == "a" or self.in_link[self.parent[node]])
        if self.hinted:
            self._cut_hinted()

    def _open(self, stack: list[int], tag: str, attributes: str) -> None:
        closes = CLOSES.get(tag) or ({"p"} if tag not in INLINE else set())
        for depth in reversed(self.stops_at if closes else ()):
            name = self.tag[stack[depth]]
            if name in closes:
                self._pop(stack, depth)
                break
            if name in SCOPE:
                break
        if tag not in INLINE:
            self.texts.append((stack[-1], None))
        node, up = len(self.tag), stack[-1]
        within = self.inside[up]
        self.inside.append(within or tag in ARTICLES)
        self.tag.append(tag)
        self.parent.append(up)
        self.last.append(node)
        self.cut.append(self.cut[up] or tag in ASIDE or bool(attributes) and tag not in ("body", "html")
                        and bool(_HIDDEN.search(attributes)))
        if tag in WRAPPERS or tag == "header" and not within:
            self.hinted[node] = False
        elif attributes and tag not in ("body", "html", "main"):
            names = {n for m in _HINTED.findall(attributes) for n in "".join(m).lower().split()}
            if any(self._hints(n, within) for n in names) or names & READER_COMMENTS:
                self.hinted[node] = bool(names & READER_COMMENTS)
        self.places.setdefault(tag, []).append(len(stack))
        for places, tags in ((self.blocks_at, tag not in INLINE), (self.stops_at, tag in STOPS)):
            if tags:
                places.append(len(stack))
        stack.append(node)

    @staticmethod
    def _hints(name: str, within: bool) -> bool:
        """Whether a class, id or role names something beside the main text.

        Its first word decides; in an article all do, as its own parts may be called search-method or social-history.
        """
        if within:
            words = set(_WORDS.findall(name))
            return bool(words & HINTS) and words <= HINTS | NEUTRAL
        return _WORD.match(name)[0] in HINTS | TOP_HINTS

    def _pop(self, stack: list[int], depth: int) -> None:
        """Closes all open elements from ``depth`` on."""
        for place in range(len(stack) - 1, depth - 1, -1):
            self.places[self.tag[stack.pop()]].pop()
            for places in (self.blocks_at, self.stops_at):
                if places[-1] == place:
                    places.pop()

    def _cut_hinted(self) -> None:
        """Cuts the elements in ``hinted``, but none that holds most of the page's unlinked text."""
        plain = [0] * len(self.tag)
        for node, text in self.texts:
            if text and not self.cut[node] and not self.in_link[node]:
                plain[node] += len("".join(text.split()))
        for node in range(len(self.tag) - 1, 0, -1):
            plain[self.parent[node]] += plain[node]
        for node in range(1, len(self.tag)):
            comments, rest = self.hinted.get(node), plain[0] - plain[node]
            self.cut[node] |= self.cut[self.parent[node]] or comments is not None and (
                plain[node] <= rest or comments and rest >= SHORT_TEXT)

    def _close(self, stack: list[int], tag: str) -> None:
        places = self.places.get(tag)
        if places and (tag not in INLINE or places[-1] > self.blocks_at[-1]):
            if tag not in INLINE:
                self.texts.append((stack[-1], None))
            self._pop(stack, places[-1])

    def densities(self) -> tuple[list[float], list[float]]:
        """Composite text density of every element, and the sum over its children."""
        n = len(self.tag)
        chars, linked, tags, links = [0] * n, [0] * n, [0] * n, [0] * n
        in_link = self.in_link
        for node in range(1, n):
            tags[node] = int(not self.cut[node] and self.tag[node] not in MATH)
            links[node] = int(not self.cut[node] and self.tag[node] == "a")
        for node, text in self.texts:
            if text and not self.cut[node]:
                size = len(text) - text.count(" ")
                chars[node] += size
                linked[node] += size * in_link[node]
        for node in range(n - 1, 0, -1):
            for counts in (chars, linked, tags, links):
                counts[self.parent[node]] += counts[node]
        share = linked[0] / max(chars[0], 1)
        density, total = [0.0] * n, [0.0] * n
        for node in range(n - 1, -1, -1):
            c, lc, t, lt = chars[node], max(linked[node], 1), max(tags[node], 1), max(links[node], 1)
            if c:
                base = math.log(c / max(c - linked[node], 1) * linked[node] + share * c + math.e)
                density[node] = c / t * max(0.0, math.log(max(c / lc * t / lt, 1.0)) / max(base, 1.0))
            if node:
                total[self.parent[node]] += density[node]
        return density, total

    def main(self) -> list[bool]:
        """For every entry of ``texts``, whether it belongs to the main text."""
        density, total = self.densities()
        core = max((n for n in range(len(self.tag)) if not self.cut[n]), key=lambda n: (total[n], -n))
        path = [core]
        while path[-1]:
            path.append(self.parent[path[-1]])
        threshold = LENIENCE * min((density[n] for n in path if self.tag[n] not in ("#root", "html")), default=0.0)
        marked = [i for i, n in enumerate(path) if self.tag[n] in ARTICLES]
        if marked:
            path = path[marked[-1]:]
        parts, above = self._parts(path), set(path[1:])
        runs = [(part, len(list(run))) for part, run in groupby(parts[node] for node, _ in self.texts)]
        keep, at = [], 0
        sizes = []
        for part, length in runs:
            sizes.append(self._size(at, at + length))
            at += length
        for (part, _), (chars, linked) in zip(runs, sizes):
            own = part in above  # text between the parts, in none of them
            dense = chars * math.log(max(chars, 1)) if own else density[part]
            keep.append(part == path[0] or chars > 2 * linked and dense >= threshold
                        and (not marked or not own and self._holds(part, ARTICLES)))
        self._add_neighbours(keep, runs, sizes, above, bool(marked))
        return [kept for kept, (_, length) in zip(keep, runs) for _ in range(length)]

    def _parts(self, path: list[int]) -> list[int]:
        """The part of every element: ``path[0]``, a block beside the path, or the path's element whose own text it holds."""
        above, parts = set(path[1:]), []
        for node, up in enumerate(self.parent):
            begins = node in above or node == path[0] or up in above and parts[up] == up and self.tag[node] not in INLINE
            parts.append(node if begins else parts[up])
        return parts

    def _size(self, start: int, stop: int) -> tuple[int, int]:
        """Characters of the uncut texts from ``start`` to ``stop``, and how many of them are in links."""
        chars = linked = 0
        for node, text in self.texts[start:stop]:
            if text and not self.cut[node]:
                size = len("".join(text.split()))
                chars += size
                linked += size * self.in_link[node]
        return chars, linked

    def _holds(self, part: int, tags: frozenset[str]) -> bool:
        return any(self.tag[n] in tags and not self.cut[n] for n in range(part, self.last[part] + 1))

    def _add_neighbours(self, keep: list[bool], runs: list[tuple[int, int]], sizes: list[tuple[int, int]],
                        above: set[int], marked: bool) -> None:
        """Keeps headings and short paragraphs between kept parts and directly beside them.

        Around a marked article only headings count before it, and nothing after it.
        """
        first, last = keep.index(True), len(keep) - 1 - keep[::-1].index(True)

        def prose(i: int, tags: frozenset[str]) -> bool:
            part, (chars, linked) = runs[i][0], sizes[i]
            return chars > 2 * linked and (part in above and not marked or part not in above and self._holds(part, tags))

        for i in range(first, last):
            keep[i] = keep[i] or prose(i, HEADINGS | PARAGRAPHS)
        before = HEADINGS if marked else HEADINGS | PARAGRAPHS
        for i in range(first - 1, -1, -1):
            if sizes[i][0] and not prose(i, before):
                break
            keep[i] = True
        for i in range(last + 1, len(keep)):
            if marked or sizes[i][0] and not (self.tag[runs[i][0]] in PARAGRAPHS and prose(i, PARAGRAPHS)):
                break
            keep[i] = True

    def blocks(self) -> list[str]:
        """The main text's blocks, white space joined and character references decoded."""
        out, now = [], []
        for (node, text), kept in (*zip(self.texts, self.main() if self.texts else []), ((0, None), True)):
            if text is None:
                block = " ".join(html.unescape("".join(now)).split())
                if block:
                    out.append(block)
                now = []
            elif kept and not self.cut[node]:
                now.append(text)
        return out


def main_text(source: str | None) -> str:
    """The page's main text, a line per block; empty for null, empty and textless pages."""
    if not source:
        return ""
    return "\n".join(Page(source).blocks())


def extract(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``text_col``; all other columns stay."""
    names = [c for c in pages.columns if c != text_col]
    place = names.index(html_col) if html_col in names else None
    if place is None:
        raise ValueError(f"no column {html_col}")

    def texts(batches):
        for batch in batches:
            found = [main_text(value.as_py()) for value in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], names=[*names, text_col])

    out = pages.select(*[F.col(f"`{c}`") for c in names])
    return out.mapInArrow(texts, StructType([*out.schema.fields, StructField(text_col, StringType())]))

"""Main text of web pages by composite text density.

A node's density is its characters for each tag, lowered where they stand in links.
An article's node has many dense children, so the node whose children's densities have
the largest sum is taken.  The least density on its way up to the body is the threshold
that other parts of the page must reach to count as content too.  Where the page marks an
article around the node, the short parts of that article belong to it as well.

Parts whose tag, role, class or id says that they are not the article are left out first;
headings and paragraphs are never left out for their own class or id.
Such words also stand on wrappers of the article ("sidebar-right" on the column beside the
sidebar, a form around the whole page), so words that would leave out the bulk of the page's
text, and leave too little to be its article, do not count on that page.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table
tbody td tfoot th thead tr ul""".split())
NOT_TEXT = frozenset("""audio button canvas head iframe input label math noscript object script select style svg template
textarea title video""".split())
NOT_ARTICLE = frozenset("aside dialog footer form menu nav".split())
NOT_TEXT_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
# A class or id names a part of the page if it is made of such words and of words for layout alone:
# "related-posts" does, "related-work" (from a heading's text) and "has-sidebar" don't.
PARTS = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment commentform commentlist comments
consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice popup promo promoted
related replies share sharing sidebar social sponsored subscribe toolbar widget""".split())
LAYOUT = frozenset("""archive area article articles aside bar block bottom box button buttons card column container content desktop div
fixed form global header holder icons inner item items left links list main message mobile new outer overlay page panel
post posts primary reader region respond right row secondary section signup site slot stories thread top unit user wrap
wrapper""".split())
# Parts so named are often longer than a short article.
OFTEN_LONG = frozenset("""alert comment commentform commentlist comments consent contentinfo cookie cookies dialog disqus footer gdpr modal notice popup
related replies""".split())
SHORT = 140  # characters outside links that a heading, a byline and a date may have together
# An element of the first kind ends an open one of the second, up to the tags that shut it in.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}}
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Their class and id say what they are about, not what part of the page they are.
NAMED_BY_TOPIC = frozenset("body html main article h1 h2 h3 h4 h5 h6 p".split())
SHUT_IN = frozenset("table td th ul ol dl article section div button body".split())


@lru_cache(10_000)
def _named(names: str) -> frozenset[str]:
    """The parts of a page that classes and ids name."""
    found = set()
    for name in names.split():
        words = {word for word in re.split(r"[\W_\d]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()) if len(word) > 1}
        if words <= PARTS | LAYOUT:
            found |= words & PARTS
    return frozenset(found)


class _Page(HTMLParser):
    """The page's nodes in page order: parent, tag, own text parts, whether in a link, whether left out.

    ``why`` holds the words for which a node may be no part of the article.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.out, self.linked = [-1], ["html"], [False], [False]
        self.why: list[frozenset[str]] = [frozenset()]
        self.headed: set[frozenset[str]] = set()  # the words over main headings
        self.parts: list[tuple[int, str]] = []  # (node, text); a start or end of a node is an empty text
        self.open = [0]

    def _end(self, tags: set[str], shut: frozenset[str]) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            tag = self.tag[self.open[k]]
            if tag in tags:
                self._leave(k)
                return
            if tag in shut:
                return

    def _leave(self, depth: int) -> None:
        self.parts += [(n, "") for n in reversed(self.open[depth:])]
        del self.open[depth:]

    def _end_head(self, tag: str | None) -> None:
        """Ends an open head, whose end tag may be omitted, where an element or text follows that it cannot hold."""
        if self.tag[self.open[-1]] == "head" and tag not in IN_HEAD:
            self._leave(len(self.open) - 1)
        elif tag == "body":
            self._end({"head"}, frozenset({"template"}))

    def _words(self, tag: str, given: dict) -> set[str]:
        """What an element's tag, role, class and id say against its being part of the article."""
        words = {tag} & NOT_ARTICLE | {(given.get("role") or "").lower()} & NOT_TEXT_ROLES
        if tag not in NAMED_BY_TOPIC:
            words |= _named(f"{given.get('class') or ''} {given.get('id') or ''}")
        if tag == "header" and not any(self.tag[n] in ("article", "main") for n in self.open):
            words.add(tag)
        if "hidden" in given:
            words.add("hidden")
        return words

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._end_head(tag)
        if tag in BLOCKS and tag not in ("body", "html"):
            self._end({"p"}, SHUT_IN)
        if tag in ENDS:
            self._end(ENDS[tag], SHUT_IN - ENDS[tag])
        above = self.open[-1]
        self.parent.append(above)
        self.tag.append(tag)
        self.out.append(self.out[above] or tag in NOT_TEXT)
        self.linked.append(self.linked[above] or tag == "a")
        own = self._words(tag, dict(attrs))
        self.why.append(self.why[above] | own if own else self.why[above])
        if tag in ("h1", "main"):
            self.headed.add(self.why[-1])
        node = len(self.tag) - 1
        self.parts.append((node, " " if tag == "br" else ""))
        if tag not in VOID:
            self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("body", "html"):  # what follows them still belongs to the page
            self._end({tag}, frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head(None)
        self.parts.append((self.open[-1], data))


def _leave_out(page: _Page) -> None:
    """Leaves out the parts that are named as something else than the article."""
    size: Counter[frozenset[str]] = Counter()
    for node, text in page.parts:
        if text and not page.out[node] and not page.linked[node]:
            size[page.why[node]] += len("".join(text.split()))
    rest, void = size.pop(frozenset(), 0), frozenset()
    for words in sorted(size, key=lambda w: (bool(w & OFTEN_LONG), -size[w], sorted(w))):
        if words & OFTEN_LONG:
            article = size[words] > rest and words in page.headed or rest < SHORT and size[words] > 10 * rest
        else:
            article = size[words] > 3 * rest
        if article:
            void = words
            break
    page.out = [out or not why <= void for out, why in zip(page.out, page.why)]


def _densities(page: _Page) -> tuple[list[float], list[float]]:
    """Each node's composite density, and the sum of its children's."""
    n = len(page.tag)
    chars, link_chars, tags, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    in_link = page.linked
    for node, text in page.parts:
        if not page.out[node] and text:
            size = len("".join(text.split()))
            chars[node] += size
            link_chars[node] += size * in_link[node]
    for k in range(n - 1, 0, -1):
        if not page.out[k]:
            above = page.parent[k]
            chars[above] += chars[k]
            link_chars[above] += link_chars[k]
            tags[above] += tags[k] + 1
            link_tags[above] += link_tags[k] + in_link[k]
    page_share = link_chars[0] / max(chars[0], 1)
    density, total = [0.0] * n, [0.0] * n
    for k in range(n - 1, -1, -1):
        if chars[k]:
            c, t, lc, lt = chars[k], max(tags[k], 1), max(link_chars[k], 1), max(link_tags[k], 1)
            base = log(c / max(c - link_chars[k], 1) * link_chars[k] + page_share * c + e)
            density[k] = c / t * max(log(max(c / lc * t / lt, 1.0)) / log(max(base, 1.0) + e - 1), 0.0)
        if k and page.tag[k] in BLOCKS:  # an inline child is part of its block, not a part of the article
            total[page.parent[k]] += density[k]
    return density, total


def _content(page: _Page) -> list[bool]:
    """Whether each node belongs to the article."""
    density, total = _densities(page)
    n = len(density)
    best = max(range(n), key=lambda k: (total[k], density[k]))
    threshold, k, marked = density[best], best, {page.tag[best]: best}
    while k > 0 and page.tag[k] != "body":
        k = page.parent[k]
        threshold = min(threshold, density[k]) if density[k] else threshold
        marked.setdefault(page.tag[k], k)
    # In every part that reaches the threshold, the subtree with the largest sum is content.
    top = list(range(n))
    for k in range(n - 1, 0, -1):
        above = page.parent[k]
        if page.tag[k] in BLOCKS and total[top[k]] > total[top[above]]:
            top[above] = top[k]
    chosen = [False] * n
    if whole := marked.get("article") or marked.get("main"):
        chosen[whole] = True
    for k in range(n):
        under = k > 0 and chosen[page.parent[k]]
        if under:
            chosen[k] = True
        elif density[k] >= threshold and density[k] > 0 and (k == 0 or page.tag[k] in BLOCKS):
            chosen[top[k]] = True
    return [c and not out for c, out in zip(chosen, page.out)]


def main_text(html: str | None) -> str:
    """The article's blocks, one a line, with white space inside a block as one space."""
    page = _Page()
    page.feed(html or "")
    page.close()
    _leave_out(page)
    content = _content(page)
    blocks, held = [], []
    for node, text in page.parts:
        if content[node]:
            held.append(text)
        if not text and page.tag[node] in BLOCKS:
            blocks.append(held)
            held = []
    blocks.append(held)
    return "\n".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks)))


def extracted(html: Column) -> Column:
    """The main text of each page; null and empty pages, and pages without one, give an empty text."""
    return F.arrow_udf(lambda pages: pa.array([main_text(p.as_py()) for p in pages], pa.string()), "string")(html)

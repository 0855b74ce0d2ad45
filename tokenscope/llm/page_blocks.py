"""Text blocks of an HTML page, each with the branch of the document tree it stands in."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

#: Elements that never hold main text.
NEVER = frozenset("head script style noscript template iframe object svg canvas nav footer aside menu dialog button select textarea".split())
#: Elements that say that main text is inside.
MAIN = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in class, id or role that name a part of the page other than its main text.
OTHER_PARTS = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices notification popup promo promotion related
replies search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget""".split())
#: Of these, the ones that hold articles of their own, such as readers' comments and teasers: anywhere in a name, and as a whole name.
BESIDE = frozenset("comment comments disqus related replies sponsored".split())
BESIDE_WHOLE = frozenset("ad ads advert adverts advertisement complementary contentinfo footer menu nav navbar navigation promo promotion sidebar sponsor widget".split())
#: Words that say no more than that something is a part of a page. With these alone beside it, a name from above names a part also inside an article.
PLAIN_PARTS = frozenset("area bar block box button buttons container form inner item list outer panel section slot unit wrapper".split())
READERS = frozenset("comment comments disqus".split())
RAW = ("script", "style", "noscript", "template", "iframe", "textarea", "title", "svg")
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
head header hgroup hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>" + "|".join(RAW) + r")(?=[\s/>])(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<[!?][^>]*+>|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?=>)|[^>]*+)>", re.S | re.I)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: A name that says what a part contains, such as has-sidebar.
_STATE = re.compile(r"(?<!\S)(?:has|no|with)[-_]\S+", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    """An element of the page, and what its own markup says of the text in it."""

    tag: str
    node: int                         # its place in the style tree of its site
    above: Element | None = None
    dropped: bool = False             # never main text
    doubtful: bool = False            # dropped unless it holds an article
    main: bool = False                # an article or main element, or inside one
    article: bool = False             # an article, or inside one
    linked: bool = False
    branch: Element | None = None     # the innermost element that the style tree judges its text by
    holds_main: bool = False
    holds_heading: bool = False


@dataclass
class Block:
    text: str
    link_chars: int
    element: Element

    @property
    def branch(self) -> Element | None:
        """The branch it is judged by; none in an article, which stays whole."""
        return None if self.element.article else self.element.branch


def _names_part(names: str) -> bool:
    """Whether a class or role, as a whole, names a part other than main text: cookie-notice does, search-results doesn't."""
    for name in names.split():
        words = {x.lower() for x in _WORDS.findall(name)}
        if not READERS.isdisjoint(words) or words - PLAIN_PARTS and words <= OTHER_PARTS | PLAIN_PARTS:
            return True
    return False


@dataclass
class _Reader:
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)
    open: list[Element] = field(default_factory=lambda: [Element("", 0)])
    tags: Counter = field(default_factory=Counter)
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0

    def text(self, piece: str) -> None:
        if piece and not self.open[-1].dropped:
            self.parts.append(piece)
            if self.open[-1].linked:
                self.link_chars += len(piece)

    def close_block(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            self.blocks.append(Block(text, self.link_chars, self.open[-1]))
        self.parts, self.link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK:
            self.close_block()
            if tag == "li":
                self.close_open("li", ("ul", "ol", "menu"))
            self.close_open("p", BLOCK)
        elif tag == "br":
            self.text(" ")
        if tag in EMPTY:
            return
        above = self.open[-1]
        found = [(m[0].lower(), "".join(m[1:])) for m in _NAMES.findall(attributes)] if attributes else []
        names = " ".join(name for _, name in found)
        dropped = above.dropped or tag in NEVER
        doubtful = tag == "form" or tag == "header" and not above.main
        if names and tag in BLOCK and tag not in ("html", "body", *MAIN):
            own = _STATE.sub("", names)
            words = {x.lower() for x in _WORDS.findall(own)}
            if above.article:
                # Ids in an article often come from its headings, so of these only the ones of readers' comments count.
                dropped |= tag not in HEADINGS and (not READERS.isdisjoint(words) or _names_part(_STATE.sub("", " ".join(name for kind, name in found if kind != "id"))))
            else:
                dropped |= not BESIDE.isdisjoint(words) or not BESIDE_WHOLE.isdisjoint(own.lower().split())
                doubtful |= not OTHER_PARTS.isdisjoint(words)
        # Articles often have an id of their own on each page.
        node = xxhash.xxh3_64_intdigest(f"{above.node} {tag} {'' if tag in MAIN else names}") >> 1
        element = Element(tag, node, above, dropped, doubtful, above.main or tag in MAIN, above.article or tag == "article", above.linked or tag == "a")
        if tag not in MAIN:
            element.branch = element if tag in BLOCK and not (above.main and tag in HEADINGS) else above.branch
        self.elements.append(element)
        self.open.append(element)
        self.tags[tag] += 1

    def close(self, i: int) -> None:
        self.tags.subtract(e.tag for e in self.open[i:])
        del self.open[i:]

    def close_open(self, tag: str, within: frozenset | tuple) -> None:
        """Close an element that was left open, if it is in the same container."""
        for i in range(len(self.open) - 1, 0, -1) if self.tags[tag] else ():
            if self.open[i].tag == tag:
                self.close(i)
                return
            if self.open[i].tag in within:
                return

    def end(self, tag: str) -> None:
        if tag in BLOCK:
            self.close_block()
        for i in range(len(self.open) - 1, 0, -1) if self.tags[tag] else ():
            if self.open[i].tag == tag:
                self.close(i)
                return
            if tag not in BLOCK and self.open[i].tag in BLOCK:
                return

    def settle(self) -> None:
        """Drop the doubtful elements that hold no article, with all that is in them."""
        for e in reversed(self.elements):
            if not e.dropped:
                e.above.holds_main |= e.holds_main or e.tag in MAIN
                e.above.holds_heading |= e.holds_heading or e.tag == "h1"
        for e in self.elements:
            e.dropped |= e.above.dropped or e.doubtful and not (e.holds_main or e.tag == "form" and e.holds_heading)


def page_blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in page order, without the parts whose markup says that they aren't main text.

    A form or a named part that holds an article or main element is the page's frame and stays, unless it is
    one for comments, teasers and the like. So does a form with a main heading. Inside an article a part goes only if a
    whole name says so. References are decoded and white space is one space. Unclosed and stray tags are taken as browsers
    do. The time follows the length of the page, however deep its elements are.
    """
    page, reader, at = page or "", _Reader(), 0
    for token in _TOKEN.finditer(page):
        reader.text(page[at:token.start()])
        at = token.end()
        if token["tag"]:
            (reader.end if token["end"] else reader.start)(*[token["tag"].lower(), token["attributes"]][:1 if token["end"] else 2])
    reader.text(page[at:])
    reader.close_block()
    reader.settle()
    return [b for b in reader.blocks if not b.element.dropped]

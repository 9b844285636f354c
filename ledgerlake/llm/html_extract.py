"""Main text of web pages by consensus: the pages of a host vote for the containers that hold their text."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.batches import map_batches, with_doc
from ledgerlake.session import cut_lineage

# Elements whose content is never shown as text, and those that hold page furniture.
UNREAD = frozenset("""script style noscript template iframe object svg canvas button select textarea input head title audio
    video map""".split())
SKIPPED = UNREAD | frozenset("nav header footer aside form menu dialog".split())

# Words that mark page furniture, adverts, notices and reader comments when a class, id or role consists of them.
FURNITURE = frozenset("""ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar
    side nav navbar navigation menu menubar breadcrumb breadcrumbs header masthead footer foot cookie cookies consent
    notice notices gdpr popup modal overlay newsletter subscribe subscription signup login share sharing social related
    recommended recommendations comment comments commentlist disqus replies respond widget widgets toolbar pagination pager
    complementary contentinfo search hidden""".split())

# A search box is furniture; a text about searching is not. What tells them apart is a field to type in.
FIELDS = frozenset("input select textarea button".split())

# Words that say nothing of the content and may stand beside a furniture word, as in "site-footer" or "ad-slot".
NEUTRAL = frozenset("""area bar block bottom box button buttons container global inner items left links list outer
    panel posts right section site slot top unit wrap wrapper""".split())

# Furniture that may be longer than the text it stands beside, so that its length proves nothing.
ASIDES = frozenset("""ad ads adv advert adverts advertisement advertising sponsor sponsored cookie cookies consent gdpr comment
    comments commentlist disqus replies respond nav header footer aside menu dialog""".split())

# Elements that start and end a block of text.
BLOCKS = frozenset("""address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5
    h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul caption""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("article body div main section td".split())

# Elements that a new block closes when they are still open.
_CLOSED_BY_BLOCK = frozenset(("p",))
_CLOSES_ITSELF = {"li": ("ul", "ol"), "td": ("tr", "table"), "th": ("tr", "table"), "tr": ("table",), "dd": ("dl",),
                  "dt": ("dl",)}

# Elements whose content is no markup, and those that a slash closes.
_RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)
        for tag in "script style textarea title iframe noembed noframes".split()}
_SLASH_CLOSES = frozenset("svg math".split())

# Elements nested deeper count as parts of the one around them, as in browsers.
MOST_DEPTH = 256

# Disagreements between pages and their host that are sent to every task; more are joined by a shuffle.
BROADCAST_CHANGES = 1_000_000

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>""")
_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)")
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?+""")
_MARKING = re.compile("class|id|role|hidden", re.IGNORECASE)

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_WORDS = re.compile(r"[a-z]{2,}")
_SPACE = re.compile(r"\s+")


def attributes(text: str) -> dict[str, str]:
    """Attributes by lower-case name; of repeated ones, the first."""
    found: dict[str, str] = {}
    if _MARKING.search(text):
        for name, *values in _ATTRIBUTE.findall(text):
            found.setdefault(name.lower(), unescape("".join(values)))
    return found


def markup(html: str) -> Iterator[tuple[str, str, str]]:
    """The parts of a page in order: ``text``, and ``start`` and ``end`` tags with their name and attributes.

    Takes any input, in time proportional to its length: what is no tag or comment is text, a declaration ends at its
    first ``>``, and a tag, comment or script that never ends takes the rest of the page.
    """
    at, quotes = 0, True
    while (tag := html.find("<", at)) >= 0:
        if tag > at:
            yield "text", unescape(html[at:tag]), ""
        found = _TAG.match(html, tag) if quotes else None
        if found is None and (name := _NAME.match(html, tag)):
            # Quotes that do not pair up are not believed in the rest of the page.
            quotes, end = False, html.find(">", tag)
            if end < 0:
                return
            closing, name, rest, at = *name.groups(), html[name.end():end], end + 1
        elif found:
            closing, name, rest, at = *found.groups(), found.end()
        elif html.startswith(("<!", "<?", "</"), tag):
            ends = "-->" if html.startswith("<!--", tag) else ">"
            end = html.find(ends, tag + 2)
            if end < 0:
                return
            at = end + len(ends)
            continue
        else:
            yield "text", "<", ""
            at = tag + 1
            continue
        name = name.lower()
        yield "end" if closing else "start", name, rest
        if name in _RAW and not closing:
            end_tag = _RAW[name].search(html, at)
            if end_tag is None:
                return
            at = end_tag.start()
    if at < len(html):
        yield "text", unescape(html[at:]), ""


class Element:
    __slots__ = ("tag", "path", "skipped", "above", "furniture", "in_body", "depth")

    def __init__(self, tag: str, path: str, skipped: bool, above: Element | None, furniture: Furniture | None = None):
        self.tag, self.path, self.skipped, self.above = tag, path, skipped, above
        self.furniture = furniture
        self.in_body = tag in ("article", "main") or above is not None and above.in_body
        self.depth = above.depth + 1 if above is not None else 0


class Furniture:
    """An element marked as furniture, and what speaks against the mark."""

    __slots__ = ("above", "aside", "search", "chars", "holds")

    def __init__(self, above: Furniture | None, words: frozenset[str]):
        self.above, self.aside, self.search = above, not words.isdisjoint(ASIDES), words == {"search"}
        self.chars = 0
        self.holds: set[str] = set()


@lru_cache(maxsize=10_000)
def furniture_words(marks: str) -> frozenset[str]:
    """The furniture words of those names in ``marks`` that hold no word of another kind."""
    found: set[str] = set()
    for name in marks.lower().split():
        words = set(_WORDS.findall(name)) - NEUTRAL
        if words <= FURNITURE:
            found |= words
    return frozenset(found)


def step_name(tag: str, classes: str) -> str:
    """A path step that pages of one host share: the tag and its classes, digits generalised."""
    names = sorted({re.sub(r"\d+", "#", c.lower()) for c in classes.split()})
    return ".".join([tag, *names])


class Page:
    """The text blocks of a page, each with the element that holds it and the length of its links."""

    def __init__(self, html: str):
        self.here = Element("", "", False, None)
        self.open: Counter[str] = Counter()
        self.blocks: list[tuple[Element, str, int]] = []
        self.pending: list[tuple[Element, str, bool]] = []
        for kind, text, rest in markup(html):
            if kind == "text":
                if not self.here.skipped:
                    self.pending.append((self.here, text, self.open["a"] > 0))
            elif kind == "start":
                self._start(text, rest)
            else:
                self._end(text)
        self._end_block()
        self._drop_furniture()

    def _start(self, tag: str, rest: str) -> None:
        if tag in BLOCKS:
            self._end_block()
            self._close_open(tag)
        elif tag == "br":
            self.pending.append((self.here, " ", False))
        above = self.here.furniture
        if tag in FIELDS or tag in ("article", "main"):
            x = above
            while x is not None:
                x.holds.add("field" if tag in FIELDS else tag)
                x = x.above
        if tag in VOID or self.here.depth >= MOST_DEPTH or tag in _SLASH_CLOSES and rest.endswith("/"):
            return
        found = attributes(rest)
        names = found.get("class", "")
        skipped = self.here.skipped or tag in UNREAD or "hidden" in found
        words = self._marks(tag, names, found) if not skipped else None
        path = f"{self.here.path}/{step_name(tag, names)}" if tag in BLOCKS else self.here.path
        self.here = Element(tag, path, skipped, self.here, Furniture(above, words) if words else above)
        self.open[tag] += 1

    def _marks(self, tag: str, names: str, found: dict[str, str]) -> frozenset[str]:
        """What marks an element as furniture. Headings and paragraphs often have ids made from their words.

        The header of an article or of the main element holds its headline.
        """
        if tag == "header" and self.here.in_body:
            return frozenset()
        if tag in SKIPPED:
            return frozenset((tag,))
        if not found or tag in ("body", "html", "article", "main") or tag in _HEADINGS:
            return frozenset()
        return furniture_words(f"{names} {'' if tag == 'p' else found.get('id', '')} {found.get('role', '')}")

    def _close_open(self, tag: str) -> None:
        """End the paragraph, list item or cell that the start of ``tag`` implies is over."""
        ends = _CLOSES_ITSELF.get(tag, ())
        if not any(self.open[t] for t in _CLOSED_BY_BLOCK) and not (ends and self.open[tag]):
            return
        x: Element | None = self.here
        while x is not None and x.above is not None and x.tag not in CONTAINERS - {"td"} and x.tag not in ends:
            if x.tag in _CLOSED_BY_BLOCK or x.tag == tag and ends:
                self._leave(x)
            x = x.above

    def _leave(self, element: Element) -> None:
        while self.here is not element.above:
            self.open[self.here.tag] -= 1
            self.here = self.here.above

    def _end(self, tag: str) -> None:
        if not self.open[tag]:
            return
        x: Element | None = self.here
        while x is not None and x.tag != tag:
            if x.tag in CONTAINERS and tag not in CONTAINERS and tag not in SKIPPED:
                return  # a stray end tag does not close the container around it
            x = x.above
        if x is None or x.above is None:
            return
        if tag in BLOCKS:
            self._end_block()
        self._leave(x)

    def _end_block(self) -> None:
        """Close the block in hand. Furniture inside it, such as an advert in a paragraph, becomes a block of its own."""
        parts: dict[Furniture | None, list[tuple[Element, str, bool]]] = {}
        for part in self.pending:
            parts.setdefault(part[0].furniture, []).append(part)
        self.pending.clear()
        for furniture, held in parts.items():
            text = _SPACE.sub(" ", "".join(data for _, data, _ in held)).strip()
            if text:
                element = self.here if furniture is self.here.furniture else held[0][0]
                self.blocks.append((element, text, sum(len(data) for _, data, linked in held if linked)))

    def _drop_furniture(self) -> None:
        """Leave out the blocks in furniture, but believe no mark on an element that holds the page's main text.

        That is one around the main element or, on a page without article or main text elsewhere, one
        around an article or more than half of the text; ``ASIDES`` must hold both.
        """
        has_body, total = False, 0
        for element, text, _ in self.blocks:
            total += len(text)
            has_body |= element.furniture is None and element.in_body
            x = element.furniture
            while x is not None:
                x.chars += len(text)
                x = x.above

        def dropped(x: Furniture | None) -> bool:
            while x is not None:
                if x.search and "field" not in x.holds:
                    x = x.above
                    continue
                signs = ("article" in x.holds) + (2 * x.chars > total)
                if "main" not in x.holds and (has_body or signs < (2 if x.aside else 1)):
                    return True
                x = x.above
            return False

        self.blocks = [block for block in self.blocks if not dropped(block[0].furniture)]

    def containers(self) -> tuple[list[str], set[str]]:
        """The container path of every block, and the paths that hold main text as far as this page shows.

        A container scores what its own blocks hold, less links, and half of what its children pass up. Main
        text is what lies in articles or the main element when the best container does. Otherwise it is all below the
        best container and all other containers that are not mostly links. Articles are taken whole.
        """
        scores: dict[str, float] = {}
        worths: dict[str, int] = {}
        places: list[str] = []
        for element, text, link_chars in self.blocks:
            share, x, nearest, article = 1.0, element, None, None
            worth = len(text) - min(len(text), 2 * link_chars)
            while x is not None:
                if x.tag in CONTAINERS:
                    if share > 0.1:
                        scores[x.path] = scores.get(x.path, 0.0) + worth * share
                        share /= 2
                    nearest = nearest or x.path
                    article = x.path if x.tag == "article" else article
                x = x.above
            places.append(article or nearest or "")
            worths[places[-1]] = worths.get(places[-1], 0) + worth
        best = best_path(scores)
        if best is None:
            return places, set(places)
        kind = last_tag(best)
        below = {p for p in worths if (p + "/").startswith(best + "/")}
        if kind == "main":
            return places, below
        return places, below | {p for p, worth in worths.items() if worth > 0 and (kind != "article" or last_tag(p) == kind)}


def last_tag(path: str) -> str:
    return path.rpartition("/")[2].partition(".")[0]


def best_path(scores: dict[str, float]) -> str | None:
    """The path with the highest score, widened to the article (or else the main element) that it lies in."""
    if not scores:
        return None
    steps = max(scores, key=lambda p: (scores[p], -len(p), p)).split("/")
    for wanted in ("article", "main"):
        for k, step in enumerate(steps):
            if step.split(".")[0] == wanted:
                return "/".join(steps[:k + 1])
    return "/".join(steps)


def path_code(path: str) -> int:
    return int.from_bytes(hashlib.blake2b(path.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def container_votes(html: str | None) -> list[dict]:
    """For each container path of a page: whether the page names it, and checksums of its text and of all text."""
    if not html:
        return []
    page = Page(html)
    places, named = page.containers()
    sums: dict[str, int] = {}
    whole = 0
    for path, (_, text, _) in zip(places, page.blocks):
        data = text.encode("utf-8", "surrogatepass")
        sums[path], whole = zlib.crc32(data, sums.get(path, 0)), zlib.crc32(data, whole)
    return [{"path": path_code(path), "named": path in named, "sum": value, "whole": whole} for path, value in sums.items()]


def main_text(html: str | None, changes: list[dict] | None) -> str:
    """The text in the containers that the page names, as changed by its host."""
    if not html:
        return ""
    page = Page(html)
    places, named = page.containers()
    verdicts = {c["path"]: c["keep"] for c in changes or ()}
    chosen = {p for p in set(places) if verdicts.get(path_code(p), p in named)} if verdicts else named
    own, shared = ([text for path, (_, text, _) in zip(places, page.blocks) if path in held] for held in (named, chosen))
    return "\n".join(shared if 2 * sum(map(len, shared)) >= sum(map(len, own)) else own)


def host_changes(votes: DataFrame) -> DataFrame:
    """Where a host overrules its pages: ``page``, ``path`` and whether to ``keep`` what lies there.

    ``votes`` has a row per ``page`` and container ``path``. A path stays when most pages of the host that have it
    name it, and goes when most do not, or when three pages or more, not all copies of one page, have it with the same
    text. On a tie each page decides.
    """
    repeated = (F.min("sum") == F.max("sum")) & (F.min("whole") < F.max("whole")) & (F.count(F.lit(1)) >= 3)
    margin = 2 * F.count_if("named") - F.count(F.lit(1))
    verdicts = votes.groupBy("host", "path").agg(
        F.when(repeated, False).when(margin > 0, True).when(margin < 0, False).alias("keep")).where("keep IS NOT NULL")
    return votes.join(verdicts, ["host", "path"]).where("keep <> named").select("page", "path", "keep").distinct()


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html",
                      carry: Sequence[str] | None = None) -> DataFrame:
    """The main text of every page.

    First every page names the containers that hold its text, less links and furniture (menus, headers, footers,
    sidebars, notices, adverts, forms, comments), by their paths of tags and classes. The pages of a host then vote on
    all of its paths (see ``host_changes``), and every page is read again by the winning ones. Where the vote would
    take more than half of what a page names, the page's own containers hold. Only votes are shuffled, and pages meet
    the few changes that concern them.

    Returns ``doc`` (columns in ``carry``) and ``text``: blocks in page order joined by line feeds, white space inside
    a block reduced to single spaces, character references decoded. Null or empty html gives an empty text, and
    malformed markup is read as far as it goes. Pages without a url form one host. Repeated rows vote each and get the
    same text. An empty table gives no rows.
    """
    url, html = F.col(f"`{url_col}`"), F.col(f"`{html_col}`")
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    page = F.xxhash64(url, html)
    votes = map_batches(pages.select(page.alias("page"), host.alias("host"), html.alias("html")),
                        lambda: lambda batch: {"vote": [container_votes(h) for h in batch["html"]]},
                        T.StructType([T.StructField("vote", T.ArrayType(T.StructType([
                            T.StructField("path", T.LongType()), T.StructField("named", T.BooleanType()),
                            T.StructField("sum", T.LongType()), T.StructField("whole", T.LongType())])))]), keep=("page", "host"))
    changes = cut_lineage(host_changes(cut_lineage(votes.select("page", "host", F.inline("vote")))))
    by_page = changes.groupBy("page").agg(F.collect_list(F.struct("path", "keep")).alias("changes"))
    if changes.count() <= BROADCAST_CHANGES:
        by_page = F.broadcast(by_page)
    rows = with_doc(pages, carry or pages.columns, page=page, html=html).join(by_page, "page", "left").drop("page")
    return map_batches(rows, lambda: lambda batch: {"text": [main_text(*row) for row in zip(batch["html"], batch["changes"])]},
                       T.StructType([T.StructField("text", T.StringType())]))

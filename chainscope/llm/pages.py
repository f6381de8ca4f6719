"""Main text of web pages by tag-path ratios.

Every text block of a page has a path of tags from the root.  Blocks of an
article share a few paths, and these hold much text and punctuation a block;
menus and notices don't.  The ratios of text and punctuation are summed by
path, smoothed over neighbouring blocks, fused and compared with a threshold.
The page's article or main element is the article; without one it is the part
of the page that holds most of the accepted text, with the title above it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainscope.llm.texts import map_texts, table

# A comment, declaration or tag, which the page's end may cut off.  Quotes hold a value together right after an equals sign only.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)""", re.S)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements that run on within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content isn't shown as text, and those whose content isn't even markup.
HIDDEN = frozenset("head title template noscript iframe object svg math canvas audio video select datalist".split())
RAW = frozenset("script style textarea xmp".split())
# Elements for parts beside the article.
BESIDE = frozenset("nav footer aside form button dialog menu".split())
# Words in class names, ids and roles that hint at parts beside the article.
BESIDE_NAMES = frozenset("ad ads adsense advert advertisement advertising advertorial alert banner breadcrumb breadcrumbs byline comment "
                         "commentlist comments consent cookie cookies copyright discussion disqus dialog footer form gdpr header login masthead "
                         "menu modal nav navbar navigation newsletter notice popup promo promotion recommended related reply replies respond "
                         "search share sharing sidebar signup skip social sponsor sponsored subscribe tags toolbar widget".split())
# Those for texts by readers and advertisers, which are as long and as full of punctuation as an article.
FOREIGN_NAMES = frozenset("ad ads adsense advert advertisement advertising comment commentlist comments consent cookie cookies disqus gdpr newsletter "
                          "popup promo promotion replies reply respond share sharing sidebar signup sponsor sponsored subscribe".split())
# Names that say what else is on the page, not what the part itself is.
ABOUT_OTHERS = re.compile(r"\b(?:has|with|no|without)[-_][\w-]+")
# A part with another of these names is the article's own from so many characters in punctuated blocks on, or from this share of the page's,
# unless most of it is links.
MUCH_TEXT, MUCH_OF_PAGE, NEARLY_ALL = 500, 1 / 6, 0.9
# Start tags that end an open element of the same kind.
ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
        "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
TEXT_PARTS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption table thead tbody tr td th caption header hgroup".split())
NEVER_BESIDE = frozenset("html body main p h1 h2 h3 h4 h5 h6".split())
PUNCTUATION = re.compile(r"[.,;:!?…、。，！？]")


def _blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """The page's text blocks in order, each with its path and its characters in links; without hidden parts and parts beside the article."""
    found: list[tuple[tuple[str, ...], str, int, tuple[int, ...]]] = []
    path: list[tuple[str, bool, tuple[int, ...]]] = []  # label, whether its text is left out, and the named parts it is in
    foreign: list[bool] = []  # for each part named as beside the article: whether the name is one for readers' or advertisers' texts
    holds_title: list[bool] = []  # and whether the page's title or article is in it
    text: list[str] = []
    links: list[str] = []
    in_link = False

    def close() -> None:
        line = " ".join(unescape("".join(text)).split())
        linked = len(" ".join(unescape("".join(links)).split()))
        text.clear()
        links.clear()
        if line and not (path and path[-1][1]):
            found.append((tuple(label for label, *_ in path), line, linked, path[-1][2] if path else ()))

    at, end = 0, len(html)
    while at < end:
        m = MARKUP.search(html, at)
        text.append(html[at:m.start() if m else end])
        if in_link:
            links.append(text[-1])
        if not m:
            break
        at = m.end()
        closing, tag, attributes = m[1], (m[2] or "").lower(), m[3]
        if not tag:
            continue
        if tag in RAW and not closing:
            stop = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at)
            at = stop.end() if stop else end
        elif tag in INLINE:
            in_link = not closing if tag == "a" else in_link
            text.append(" " if tag in ("br", "img") else "")
        elif closing:
            close()
            depth = next((k for k in range(len(path) - 1, -1, -1) if path[k][0].split(".")[0] == tag), None)
            if depth is not None:
                del path[depth:]
        else:
            close()
            while path and path[-1][0].split(".")[0] in ENDS.get(tag, {"p"} if tag in TEXT_PARTS or tag in ("div", "section", "article") else ()):
                path.pop()
            if tag in VOID:
                continue
            names = " ".join("".join(n) for n in NAMES.findall(attributes or "")).lower()
            inner = any(label.split(".")[0] in ("article", "main") for label, *_ in path)
            aside = tag in HIDDEN or tag in BESIDE or (tag == "header" and not inner)
            parts = path[-1][2] if path else ()
            hints = set() if tag in NEVER_BESIDE else BESIDE_NAMES.intersection(re.split(r"[^a-z]+", ABOUT_OTHERS.sub(" ", names)))
            if tag == "article":
                hints = {"comment"} if "comment" in names else set()
            if tag in ("h1", "main", "article") and not hints:
                for part in parts:
                    holds_title[part] = True
            if hints:
                parts = (*parts, len(foreign))
                foreign.append(not FOREIGN_NAMES.isdisjoint(hints))
                holds_title.append(False)
            label = tag if tag in TEXT_PARTS else ".".join([tag, *re.sub(r"\d+", "0", names).split()])
            path.append((label, aside or bool(path and path[-1][1]), parts))
    close()

    prose, size, in_links = ([0] * len(foreign) for _ in range(3))
    whole = 0
    for _, line, linked, parts in found:
        punctuated = len(line) if PUNCTUATION.search(line) else 0
        whole += punctuated
        for part in parts:
            prose[part] += punctuated
            size[part] += len(line)
            in_links[part] += linked
    least = min(MUCH_TEXT, MUCH_OF_PAGE * whole)
    own = [title or (n > NEARLY_ALL * whole if other else n >= least and n > 0 and 2 * k <= m)
           for title, other, n, m, k in zip(holds_title, foreign, prose, size, in_links)]
    return [(labels, line, linked) for labels, line, linked, parts in found if all(own[part] for part in parts)]


def main_text(html: str | None, threshold: float = 0.25) -> str:
    """The article's blocks in page order, an empty line between them; empty if the page has none."""
    blocks = _blocks(html or "")
    if not blocks:
        return ""
    totals: dict[tuple, list[float]] = defaultdict(lambda: [0, 0, 0, 0])
    for path, line, linked in blocks:
        total = totals[path]
        total[0] += len(line)
        total[1] += len(PUNCTUATION.findall(line))
        total[2] += 1
        total[3] += linked
    ratio = [totals[path][0] / totals[path][2] * (1 + totals[path][1] / totals[path][2]) for path, *_ in blocks]
    padded = [ratio[0], *ratio, ratio[-1]]
    smooth = [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:])]
    fused: dict[tuple, float] = defaultdict(float)
    for (path, *_), r, s in zip(blocks, ratio, smooth):
        fused[path] += (r * s) ** 0.5 / totals[path][2]
    least = threshold * max(fused.values())

    def in_article(path: tuple[str, ...]) -> bool:
        return any(label.split(".")[0] in ("article", "main") for label in path)

    def place(path: tuple[str, ...]) -> tuple[str, ...]:
        """The part of the page that a block stands in: the article or main element, or its path up to paragraphs, headings, lists and tables."""
        for k, label in enumerate(path):
            if label.split(".")[0] in ("article", "main"):
                return path[:k + 1]
        return path[:next((k for k, label in enumerate(path) if label in TEXT_PARTS), len(path))]

    held: dict[tuple, float] = defaultdict(float)
    for path, total in totals.items():
        if fused[path] >= least or in_article(path):
            held[place(path)] += total[0]
    article = max(held, key=lambda p: (in_article(p), held[p]))
    whole_page = not article or article[-1].split(".")[0] in ("html", "body")

    def belongs(path: tuple[str, ...]) -> bool:
        own = place(path)
        if own == article or (fused[path] >= least and not in_article(article) and own[:-1] == article[:-1]):
            return True
        return path[:len(article)] == article and (fused[path] >= least or not (whole_page or 2 * totals[path][3] > totals[path][0]))

    kept = [k for k, (path, *_) in enumerate(blocks) if belongs(path)]
    titles = [k for k in range(kept[0]) if "h1" in blocks[k][0] and place(blocks[k][0]) == article[:len(place(blocks[k][0]))]]
    return "\n\n".join(blocks[k][1] for k in titles[-1:] + kept)


def extract_text(df: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Adds ``text``, the main text of each page; null and empty pages have an empty one."""
    return map_texts(df, html, lambda pages: [pa.array([main_text(p) for p in pages.to_pylist()], pa.string())],
                     [T.StructField("text", T.StringType())], keep)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every crawled page and its length in characters."""
    return extract_text(table(spark, tables_dir, "pages"), keep=["page_id", "url"]).withColumn("n_chars", F.length("text").cast("long"))

"""Main text of web pages by the maximum-scoring run of tokens.

A page is a sequence of words and tags.  Words score positive and tags negative, and a
single pass finds the run with the largest sum: the region that is dense in text
(Pasternack and Roth, "Extracting article text from the web with maximum subsequence segmentation",
2009).  The weights are learned from pages that mark their own content with an ``article`` or
``main`` element: a tag costs the more, the more often it stands outside of content.  Elements that
are never part of an article, such as menus, forms and adverts, are taken out before, unless they wrap the content.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A tag ends before the next one begins, so that pages full of unclosed tags take linear time.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*)>|<[!?][^<>]*>|(</?[a-z][^<>]*(?=<|\Z)|[^<]+|<)",
    re.I | re.S,
)

# Elements that never belong to an article.
OUTSIDE = frozenset("head nav header footer aside form button select dialog menu".split())
# Words of classes, ids and roles that mark such elements.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored sponsors promo promos promotion banner cookie cookies consent notice alert popup modal "
    "newsletter subscribe sidebar widget widgets menu nav navbar navigation breadcrumb breadcrumbs header footer comment comments disqus replies share sharing "
    "social related recommended pagination complementary contentinfo search".split()
)
# Words that only say where an element is or what it is made of.  A name such as "site-header" is a mark, "market-share" is not.
PLACES = frozenset(
    "site page main top bottom left right side bar post posts entry article articles content block box area section container wrapper wrap inner outer "
    "list item items link links button buttons icons slot unit group panel form module primary secondary global sticky fixed the id div js".split()
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


def marked(attributes: str) -> bool:
    """Whether a class, id or role of a tag names something that is not content."""
    for name in " ".join("".join(m) for m in _NAMES.findall(attributes)).lower().split():
        words = set(re.findall("[a-z]+", name))
        if words & MARKS and words <= MARKS | PLACES or {"side", "bar"} <= words:
            return True
    return False


# Elements that start a new block of text.
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tr ul".split()
)
_SPACED = frozenset("br td th img".split())
CONTENT = ("article", "main")
GAP = "gap"  # stands where an element was taken out
UNSEEN = -0.5  # weight of a tag that no labelled page has
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def tokens(page: str) -> list[tuple[str, str]]:
    """Text pieces ``("", text)`` and tags ``(name, "")``, without elements that are never content."""
    found = []
    for m in _TOKEN.finditer(page):
        if m[3]:
            found.append((m[2] + m[3].lower(), m[4]))
        elif m[5] and not (m[5][0] == "<" and len(m[5]) > 1):
            found.append(("", m[5]))
    # From the end: where the element that begins at a tag is closed.
    closed, open_at = [0] * len(found), {}
    for i in range(len(found) - 1, -1, -1):
        name = found[i][0]
        if name.startswith("/"):
            open_at.setdefault(name[1:], []).append(i)
        elif name and name not in _VOID and open_at.get(name):
            closed[i] = open_at[name].pop()
    # Words and content elements before each token.
    words = [0, *accumulate(0 if name else len(text.split()) for name, text in found)]
    marks = [0, *accumulate(name in CONTENT for name, _ in found)]

    def wraps(i: int) -> bool:
        """Whether an element holds all marked content or, on a page without any, most of the words."""
        sums = marks if marks[-1] else words
        held = sums[closed[i]] - sums[i]
        return held == marks[-1] if marks[-1] else 2 * held > words[-1]

    out, i = [], 0
    while i < len(found):
        name, rest = found[i]
        if name and name[0] != "/" and name not in CONTENT and name != "body" and name != "html" and closed[i] and (name in OUTSIDE or marked(rest)) and not wraps(i):
            out.append((GAP, ""))
            i = closed[i]
        else:
            out.append((name, "" if name else rest))
        i += 1
    return out


def learn(pages: DataFrame, limit: int = 500) -> dict[str, float]:
    """Weights of words (key ``""``) and tags from at most ``limit`` pages that mark their content.

    The pages are chosen by a hash of their id.  Without such pages every tag has the weight ``UNSEEN``.
    """
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")).orderBy(F.xxhash64("page_id"), "html").limit(limit)
    inside, outside = Counter(), Counter()
    for (page,) in marked.select("html").toLocalIterator():
        depth = 0
        for name, text in tokens(page):
            depth -= name.lstrip("/") in CONTENT and name[0] == "/"
            (inside if depth > 0 else outside)[name.lstrip("/")] += 1 if name else len(text.split())
            depth += name in CONTENT
    cost = {t: -5 * float(np.log1p((outside[t] + 1) / (inside[t] + 1))) for t in (set(inside) | set(outside)) - {"", GAP}}
    return cost | {"": (inside[""] + 1) / (inside[""] + outside[""] + 1)}


def main_text(page: str | None, weights: Mapping[str, float]) -> str:
    """The text blocks of the best region, joined by an empty line; empty if there are none."""
    found = tokens(page or "")
    best, run, begin, region = 0.0, 0.0, 0, (0, 0)
    for i, (name, text) in enumerate(found):
        if run <= 0:
            run, begin = 0.0, i
        run += weights.get(name.lstrip("/"), UNSEEN) if name else weights.get("", 1.0) * len(text.split())
        if run > best:
            best, region = run, (begin, i + 1)
    blocks, now = [], []
    for name, text in [*found[slice(*region)], (GAP, "")]:
        if name == GAP or name.lstrip("/") in BLOCKS:
            blocks.append(" ".join(html.unescape("".join(now)).split()))
            now = []
        else:
            now.append(text if not name else " " if name.lstrip("/") in _SPACED else "")
    return "\n\n".join(b for b in blocks if b)


def extract(page: Column | str, weights: Mapping[str, float]) -> Column:
    """Main text of a column of HTML pages (null: empty)."""

    @F.pandas_udf("string")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in parts:
            yield pd.Series([main_text(p, weights) for p in pages], dtype=object)

    return run(page)

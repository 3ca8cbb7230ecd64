"""Main text of web pages, found as the run of words and tags with the highest score.

A page is a sequence of words and tags. A word scores positive and a tag
negative; a linear scan finds the run with the highest sum, which lies in the
article, as menus and footers have few words for their tags. The scores are
log-likelihood ratios learned from pages that mark their article themselves.
The run then grows to the article or main element that encloses it. Without
one, it grows outwards as long as that adds more plain text than links and text
of menus and the like. What isn't article text inside that element goes.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tatami.sources.tables import read_table

LABELLED = 2_000        # most pages that the scores are learned from

# Elements whose text is never article text.
LEFT_OUT = frozenset("script style template noscript head title nav header footer aside form button select option textarea "
                     "input label iframe object svg canvas dialog menu".split())
# Words in class, id and role that mark such elements.
MARKS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
                  "header menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsored "
                  "subscribe toolbar widget complementary contentinfo".split())
# Words that make such a class name tell of a page's layout, as in no-sidebar.
LAYOUT = frozenset("no has with without free".split())
# Elements that begin and end a block of text.
BLOCKS = frozenset("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# Elements without an end tag, and those whose content isn't markup.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = "script|style|template|noscript|textarea|title|iframe"

TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"""
                   r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true""", re.I)


def _left_out(name: str, attributes: str) -> bool:
    if name in ("html", "body"):
        return False
    if name in LEFT_OUT or attributes and HIDDEN.search(attributes):
        return True
    names = (set(re.split("[_-]+", x)) for found in ATTRIBUTE.findall(attributes) for x in "".join(found).lower().split())
    return any(MARKS & words and not LAYOUT & words for words in names)


def read_page(page: str) -> list[tuple]:
    """A page as texts and tags in order: (text or None, path of open elements, block number, left out, in a link).

    An element in a path is its number and name.
    """
    out, path, block, at, linked = [], [], 0, 0, False

    def text_of(words: str) -> None:
        out.append((words, tuple((n, tag) for n, tag, _ in path if tag != "p"), block, bool(path) and path[-1][2], linked))

    def text(to: int) -> None:
        if to > at and not page[at:to].isspace():
            text_of(page[at:to])

    for number, found in enumerate(TOKEN.finditer(page)):
        text(found.start())
        at, name = found.end(), (found[3] or "").lower()
        if not name:
            continue
        out.append((None, (), block, bool(path) and path[-1][2], linked))
        if name == "br":
            text_of(" ")
        if name == "a":
            linked = not found[2]
        if name in BLOCKS:
            block += 1
        if name in BLOCKS and path and path[-1][1] == "p":
            path.pop()
        if name in VOID:
            continue
        if found[2]:
            if any(n == name for _, n, _ in path):
                while path.pop()[1] != name:
                    pass
        elif name in BLOCKS or _left_out(name, found[4]):
            path.append((number, name, bool(path) and path[-1][2] or _left_out(name, found[4])))
    text(len(page))
    return out


def learn_scores(pages: Iterable[str | None]) -> tuple[float, float]:
    """Scores of a word and a tag, from pages with one article or main element."""
    counts = {True: [1, 1], False: [1, 1]}      # inside and outside the article: words, tags
    for page in pages:
        marked = re.search(r"<(article|main)\b.*</\1\s*>", page or "", re.S | re.I)
        if marked:
            for inside, part in ((True, marked[0]), (False, page[:marked.start()] + page[marked.end():])):
                for text, *_ in read_page(part):
                    counts[inside][text is None] += 1 if text is None else len(text.split())
    if counts == {True: [1, 1], False: [1, 1]}:
        return 1.0, -3.0
    share = {inside: words / (words + tags) for inside, (words, tags) in counts.items()}
    return (max(0.05, math.log(share[True] / share[False])), min(-0.05, math.log((1 - share[True]) / (1 - share[False]))))


def _shared(a: tuple, b: tuple) -> int:
    """How many elements two paths have in common."""
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def article_path(parts: list[tuple], path: tuple) -> tuple:
    """The path of the element that holds the whole article, of which ``path`` encloses the best run."""
    names = [name for _, name in path]
    if "article" in names:
        return path[:names.index("article") + 1]
    if "main" in names:
        return path[:names.index("main") + 1]
    added = [[0, 0] for _ in path]      # by element grown to: words of plain text, other words
    for text, other, _, out, linked in parts:
        if text is not None and (depth := _shared(other, path)) < len(path):
            added[depth][out or linked] += len(text.split())
    depth = len(path)
    while depth and (added[depth - 1][0] > added[depth - 1][1] or added[depth - 1] == [0, 0]):
        depth -= 1
    return path[:depth]


def main_text(page: str | None, scores: tuple[float, float]) -> str:
    """The article's blocks, one a line; empty if the page has no words outside menus and the like."""
    parts = read_page(page or "")
    best = total = 0.0
    begin, region = 0, None
    for k, (text, _, _, out, _) in enumerate(parts):
        total += scores[1] if text is None else len(text.split()) * scores[1 if out else 0]
        if total <= 0:
            total, begin = 0.0, k + 1
        elif total > best:
            best, region = total, (begin, k)
    if region is None:
        return ""
    texts = [part for part in parts[region[0]:region[1] + 1] if part[0] is not None and not part[3]]
    first, last = min(p[1] for p in texts), max(p[1] for p in texts)
    whole = article_path(parts, first[:_shared(first, last)])
    blocks: dict[int, list[str]] = {}
    for text, path, block, out, _ in parts:
        if text is not None and not out and path[:len(whole)] == whole:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(html.unescape("".join(x)).split()) for x in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the main ``text`` of each page in place of its markup.

    A null or empty page has an empty text. White space inside a block becomes
    one space; nothing else is shortened. Of runs with equal scores the first counts. An input column named ``text`` is
    replaced. An empty table gives no rows.
    """
    marked = pages.where(F.col(html_col).rlike("(?i)<(article|main)[ >]")).select(F.xxhash64(html_col).alias("h"), html_col)
    last = marked.select("h").distinct().orderBy("h").limit(LABELLED).agg(F.max("h")).first()[0]
    sample = marked.where(F.col("h") <= F.lit(last)).groupBy("h").agg(F.min(html_col)).orderBy("h")
    scores = learn_scores(row[1] for row in sample.toLocalIterator())
    kept = [c for c in pages.columns if c not in (html_col, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page, scores) for page in batch.column(html_col).to_pylist()], pa.string())
            yield pa.record_batch([*[batch.column(c) for c in kept], texts], names=[*kept, "text"])

    return pages.mapInArrow(run, pages.select(*kept).withColumn("text", F.lit("")).schema)


def page_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))

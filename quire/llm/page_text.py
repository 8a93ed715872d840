"""Main text of web pages, found by agreement between the pages of a host.

Each page scores its containers by the plain text in them and votes for the path
of the best one.  A path is made of tags and classes with numbers left out, so
pages made from one template have equal paths.  The path with the most votes wins
the host, and every page of the host is read from the containers under that path.
A page that lacks them, or has no host, is read from its own best container.

Forms and elements named like page furniture are left out, unless the page's text
is inside them: some sites wrap the whole page in a form or in such an element.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.stored import stored

# Elements that end the block of text before them.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
CONTAINERS = frozenset("article body div main section td".split())
# Elements whose text is never part of an article.
SKIPPED = frozenset("aside button dialog footer head header menu nav".split())
# Elements whose content is not text of the page at all.
OPAQUE = "script|style|noscript|template|svg|iframe|textarea|select|object|annotation-xml|annotation|title"
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in a class, id or role that mark page furniture, and words that only say where or what part it is.
FURNITURE = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|cookies?|footer|header|masthead|menu|nav|navbar|navigation|newsletter|notice|"
    r"pagination|popup|promo\w*|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget")
REMARKS = re.compile(r"comments?|disqus|related|replies|respond")
PLACES = frozenset(
    "area bar block body bottom box buttons column container content desktop entry first form global group holder icons "
    "inner item items left links list main mobile outer page post posts primary right secondary section site thread "
    "title top wrap wrapper".split())
# An element is kept after all if this share of its text is more than all text around it.
FORM_SHARE, FURNITURE_SHARE, REMARKS_SHARE = 1.0, 0.1, 0.001

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{OPAQUE})\b(?:.*?</(?:{OPAQUE})\s*>|.*\Z)|<[!?][^>]*>|"
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S | re.I)
_NAME = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Block:
    """A run of text, with the containers around it from the outermost in."""

    __slots__ = ("text", "linked", "around")

    def __init__(self, text: str, linked: int, around: tuple[tuple[int, str], ...]):
        self.text, self.linked, self.around = text, linked, around


@lru_cache(maxsize=1 << 14)
def furniture_share(names: str) -> float | None:
    """The share for an element with these names; None if none of them marks furniture.

    A name counts as a whole: ``site-footer`` is a footer, ``has-sidebar`` no sidebar.
    """
    shares = []
    for name in names.split():
        words = [w for w in re.split(r"[-_\d]+", name) if w and w not in PLACES]
        if words and all(FURNITURE.fullmatch(w) or REMARKS.fullmatch(w) for w in words):
            shares.append(REMARKS_SHARE if any(map(REMARKS.fullmatch, words)) else FURNITURE_SHARE)
    return min(shares, default=None)


def _kept(blocks: list[tuple[Block, tuple[int, ...]]], shares: list[float]) -> list[Block]:
    """The blocks outside doubtful elements, and those inside one that holds the page's text.

    Each block comes with the doubtful elements around it, numbered as they open.
    """
    inside: dict[tuple[int, ...], int] = {}
    for block, doubts in blocks:
        inside[doubts] = inside.get(doubts, 0) + len(block.text) - block.linked
    left_out = set()
    chains = {doubts[:n] for doubts in inside for n in range(1, len(doubts) + 1)}
    for doubts in sorted(chains, key=lambda d: -d[-1]):  # inner elements before those around them
        own = inside.get(doubts, 0)
        if own * shares[doubts[-1]] > sum(inside.get(doubts[:n], 0) for n in range(len(doubts))):
            inside[doubts[:-1]] = inside.get(doubts[:-1], 0) + own
        else:
            left_out.add(doubts[-1])
    return [block for block, doubts in blocks if left_out.isdisjoint(doubts)]


def read_blocks(page: str | None) -> list[Block]:
    """The blocks of text of a page outside its furniture, white space made single."""
    blocks: list[tuple[Block, tuple[int, ...]]] = []
    shares: list[float] = []
    # open elements: tag, path, containers around its text, whether it is skipped, doubtful elements around its text
    root = ("", "", (), False, ())
    open_: list[tuple[str, str, tuple, bool, tuple]] = [root]
    words: list[str] = []
    linked = links = serial = at = 0
    page = page or ""

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(words)).split())
        if text and not open_[-1][3]:
            blocks.append((Block(text, min(linked, len(text)), open_[-1][2]), open_[-1][4]))
        words.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            words.append(page[at:token.start()])
            linked += links and token.start() - at
        at = token.end()
        ending, tag, rest = token.group(1, 2, 3) if token.group(2) else token.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if ending else 1
        if tag == "br":
            words.append(" ")
        if tag not in BLOCKS:
            continue
        close()
        if tag in EMPTY:
            continue
        if ending:
            for i in range(len(open_) - 1, 0, -1):
                if open_[i][0] == tag:
                    del open_[i:]
                    break
            continue
        while open_[-1][0] == "p" or open_[-1][0] == tag and tag in ("li", "dt", "dd", "tr", "td", "th"):
            open_.pop()
        _, path, around, skipped, doubts = open_[-1]
        names = " ".join(next(filter(None, m.groups()[1:]), "") for m in _NAME.finditer(rest)).lower()
        kind = re.sub(r"\d+", "0", names.split(" ")[0]) if names else ""
        path = f"{path}/{tag}.{kind}" if kind else f"{path}/{tag}"
        in_article = tag == "header" and any("/article" in p for _, p in around)
        skipped = skipped or tag in SKIPPED and not in_article
        share = None if skipped or tag in ("html", "body") else furniture_share(names)
        if share is None and tag == "form" and not skipped:
            share = FORM_SHARE
        if share is not None:
            doubts = (*doubts, len(shares))
            shares.append(share)
        if tag in CONTAINERS:
            serial += 1
            around = (*around, (serial, path))
        open_.append((tag, path, around, skipped, doubts))
    words.append(page[at:])
    close()
    return _kept(blocks, shares)


def best_path(blocks: list[Block]) -> tuple[str | None, float]:
    """Path and score of the container that holds the page's main text.

    The container with the most text of its own leads to it: text counts in full for
    the container it stands in and half for the next one out; linked text does not
    count.  If that is only a part of an article, or else of the main element, the whole is taken.
    """
    scores: dict[tuple[int, str], float] = {}
    wholes: dict[tuple[int, str], tuple[int, str]] = {}
    for block in blocks:
        own = len(block.text) - block.linked
        for container, share in zip(reversed(block.around), (1.0, 0.5)):
            scores[container] = scores.get(container, 0.0) + own * share
        for i, container in enumerate(block.around):
            outward = block.around[i::-1]
            tags = [path.rsplit("/", 1)[-1].split(".")[0] for _, path in outward]
            whole = next((tag for tag in ("article", "main") if tag in tags), tags[0])
            wholes[container] = outward[tags.index(whole)]
    if not scores:
        return None, 0.0
    best, score = max(scores.items(), key=lambda x: (x[1], -x[0][0]))
    return wholes[best][1], score


def main_text(page: str | None, path: str | None = None) -> str:
    """The blocks under ``path``, or else under the page's own best path, one per line."""
    blocks = read_blocks(page)
    under = [b.text for b in blocks if any(p == path for _, p in b.around)]
    if not under:
        own, _ = best_path(blocks)
        under = [b.text for b in blocks if own is None or any(p == own for _, p in b.around)]
    return "\n".join(under)


def _vote(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        votes = [best_path(read_blocks(page)) for page in frame["html"]]
        yield pd.DataFrame({"host": frame["host"], "path": [p for p, _ in votes]}).dropna()


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` and ``n_chars`` to the ``page_id`` and ``url`` of each page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Null or empty html gives empty text.  A null or malformed url has no host.
    """
    pages = pages.select("page_id", "url", "html", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"))
    votes = pages.select("host", "html").where("host is not null").mapInPandas(_vote, "host string, path string")
    winners = stored(votes.groupBy("host", "path").count().groupBy("host").agg(
        F.max_by("path", F.struct("count", "path")).alias("path")), "host-paths")

    @F.pandas_udf("string")
    def text(page: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, q) for p, q in zip(page, path)], dtype=object)

    return (pages.join(winners, "host", "left").select("page_id", "url", text("html", "path").alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))

"""Extract the main text of web pages.

A page is read as a flat list of text blocks.  What tells a paragraph from a
menu or a notice is mostly its length, its share of link text and the same
two numbers of the blocks before and after it; the elements around it help
where blocks are short.  A decision tree, trained on the small labelled table
below, decides on each block.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.sources.tables import read_table

# Elements whose content is never text of the page.  Those of the first kind run to the end if unclosed.
UNREAD = frozenset("script style title textarea".split())
HIDDEN = re.compile(
    r"<!--|<(script|style|title|textarea|noscript|template|svg|select|button|iframe|object)\b[^>]*>", re.IGNORECASE
)
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
HOLDERS = frozenset("article aside div footer form header main nav ol section table ul".split())
FRAMES = frozenset("aside footer form nav".split())
# Names of elements that hold something else than the article, as in "ad", "site-nav" or "comment-list".
FRAME_WORD = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|footer|menu|nav|navbar|navigation|newsletter|notice|popup|"
    r"promo\w*|related|reply|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)"
)
PLACE_WORD = r"(?:site|page|main|top|bottom|left|right|primary|secondary|list|box|bar|section|area|block|body|links|item)"
FRAME_NAMES = re.compile(rf"(?<!\S)(?:{PLACE_WORD}[-_])*{FRAME_WORD}(?:[-_](?:{FRAME_WORD}|{PLACE_WORD}))*(?!\S)", re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

FEATURES = (
    "words", "links", "words_before", "links_before", "words_after", "links_after", "framed", "in_article", "heading"
)

# Blocks of made-up pages: words, words in links, place (f: inside a menu, notice or
# other frame, a: inside an article, -: neither), heading (h), main text (1) or not (0).
LABELLED_PAGES = (
    # A news page with menu, advert, article and footer.
    "1 1 f - 0, 1 1 f - 0, 2 2 f - 0, 12 0 f - 0, 9 0 a h 1, 64 0 a - 1, 38 2 a - 1, 3 0 a - 1, 51 0 a - 1, 14 1 f - 0",
    # The same with short paragraphs, and reader comments inside the article.
    "1 1 f - 0, 3 3 f - 0, 5 0 a h 1, 2 0 a - 1, 7 0 a - 1, 1 0 a - 1, 30 0 a - 1, 22 0 f - 0, 45 0 f - 0, 8 0 f - 0",
    # A blog without an article element.
    "2 2 - - 0, 2 2 - - 0, 1 1 - - 0, 7 0 - h 1, 80 3 - - 1, 55 0 - - 1, 17 0 - - 1, 90 4 - - 1, 3 3 - - 0, 2 2 - - 0",
    # A page whose menu and footer are plain blocks.
    "1 1 - - 0, 1 1 - - 0, 1 1 - - 0, 41 0 - - 1, 33 0 - - 1, 60 1 - - 1, 4 2 - - 0, 5 0 - - 0, 3 3 - - 0",
    # A shop page: notices around a long description.
    "18 1 f - 0, 2 2 - - 0, 6 0 - h 1, 70 0 - - 1, 24 0 - - 1, 2 1 - - 0, 3 3 - - 0, 25 0 f - 0",
    # A reference page with a list of links at its end, inside the article.
    "1 1 f - 0, 4 0 a h 1, 110 9 a - 1, 74 5 a - 1, 2 0 a h 1, 31 2 a - 1, 6 6 f - 0, 5 5 f - 0, 20 2 f - 0",
    # A link directory and an error page: no main text.
    "2 2 - - 0, 3 3 - - 0, 2 2 - - 0, 4 4 - - 0, 3 3 - - 0, 2 2 - - 0",
    "1 1 - - 0, 2 2 - - 0, 4 0 - - 0, 2 2 - - 0, 3 0 - - 0",
    # A directory of terms: an article whose paragraphs hold many links, or nothing else.
    "2 2 f - 0, 4 0 a h 1, 9 4 a - 1, 15 6 a - 1, 1 1 a - 1, 6 6 a - 1, 25 9 a - 1, 2 2 a - 1, 3 1 a - 1, 4 4 f - 0",
    # Plain blocks of about equal length: only the share of links tells menus from text.
    "14 13 - - 0, 12 12 - - 0, 15 14 - - 0, 14 0 - - 1, 12 1 - - 1, 15 0 - - 1, 13 1 - - 1, 14 14 - - 0, 13 12 - - 0",
    "30 28 - - 0, 26 25 - - 0, 28 1 - - 1, 31 2 - - 1, 27 0 - - 1, 29 27 - - 0",
    # An article that is one short note.
    "1 1 f - 0, 8 0 f - 0, 3 0 a h 1, 1 0 a - 1, 6 0 f - 0",
)


def features(words: list[int], linked: list[int], framed: list[bool], article: list[bool], heading: list[bool]) -> np.ndarray:
    """``FEATURES`` of every block of one page, in page order."""
    count = np.array(words, dtype=float)
    share = np.array(linked) / np.maximum(1, count)
    around = [np.concatenate([[0], v[:-1]]) for v in (count, share)] + [np.concatenate([v[1:], [0]]) for v in (count, share)]
    return np.column_stack([count, share, *around, framed, article, heading])


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of ``LABELLED_PAGES``."""
    rows, labels = [], []
    for page in LABELLED_PAGES:
        blocks = [b.split() for b in page.split(", ")]
        words, linked, place, heading, main = zip(*blocks, strict=True)
        rows.append(
            features(
                [int(w) for w in words],
                [int(w) for w in linked],
                [p == "f" for p in place],
                [p == "a" for p in place],
                [h == "h" for h in heading],
            )
        )
        labels += [m == "1" for m in main]
    return np.concatenate(rows), np.array(labels)


def fit_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5, least: int = 2):
    """A decision tree by Gini impurity: a label, or ``(feature, limit, tree up to it, tree above it)``.

    Among equally good splits, the first feature and lowest limit win.
    """
    share = labels.mean()
    if depth == 0 or share in (0, 1):
        return bool(share >= 0.5)
    best = (share * (1 - share) * labels.size - 1e-9, None)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            if min(low.sum(), (~low).sum()) < least:
                continue
            impurity = sum(part.size * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if impurity < best[0]:
                best = (impurity, (feature, float(limit), low))
    if best[1] is None:
        return bool(share >= 0.5)
    feature, limit, low = best[1]
    return feature, limit, fit_tree(rows[low], labels[low], depth - 1, least), fit_tree(rows[~low], labels[~low], depth - 1, least)


def _is_main(tree, row: list[float]) -> bool:
    while not isinstance(tree, bool):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def _without_hidden(page: str) -> str:
    """The page with a blank for each hidden element and comment, in one pass."""
    parts, at, start = [], 0, 0
    last: dict[str, int] = {}
    while opening := HIDDEN.search(page, at):
        name = (opening[1] or "").lower()
        end = len(page)
        if not name:
            found = page.find("-->", opening.end())
            end = found + 3 if found >= 0 else end
        else:
            closing = re.compile(rf"</{name}\s*>", re.IGNORECASE)
            if name not in last:
                last[name] = max((c.start() for c in closing.finditer(page)), default=-1)
            if last[name] >= opening.end():
                end = closing.search(page, opening.end()).end()
            elif name not in UNREAD:
                at = opening.end()  # never closed: what follows is text
                continue
        parts.append(page[start : opening.start()])
        at = start = end
    return " ".join([*parts, page[start:]])


class _Blocks:
    """The text blocks of a page, with what the tree looks at."""

    def __init__(self, page: str):
        self.texts: list[str] = []
        self.words, self.linked, self.framed, self.article, self.heading = [], [], [], [], []
        self.parts: list[str] = []
        self.link_parts: list[str] = []
        # Name, inside a frame, inside an article, inside an element that is a frame by its kind.
        self.open: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]
        self.in_link = self.in_heading = False
        page = _without_hidden(page)
        at = 0
        for tag in TAG.finditer(page):
            self._text(page[at : tag.start()])
            at = tag.end()
            closing, name, attributes = (tag[i] or tag[i + 3] or "" for i in (1, 2, 3))
            self._tag(bool(closing), name.lower(), attributes)
        self._text(page[at:])
        self._end_block()

    def _text(self, text: str) -> None:
        if text:
            self.parts.append(text)
            if self.in_link:
                self.link_parts.append(text)

    def _tag(self, closing: bool, name: str, attributes: str) -> None:
        if name == "a":
            self.in_link = not closing
        if not name or name in INLINE:
            return
        self._end_block()
        if name in HOLDERS:
            if closing:
                self._leave(name)
            else:
                _, framed, article, surely = self.open[-1]
                if name in ("article", "main") and not article:
                    # What lies around a whole article is no frame, whatever its name.
                    framed, article = surely, True
                surely = surely or name in FRAMES or name == "header" and not article
                names = " ".join("".join(found) for found in NAMES.findall(attributes))
                framed = framed or surely or bool(FRAME_NAMES.search(names))
                self.open.append((name, framed, article, surely))
        self.in_heading = not closing and re.fullmatch("h[1-6]", name) is not None

    def _leave(self, name: str) -> None:
        """Close the innermost open ``name``; a stray closing tag changes nothing."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == name:
                del self.open[depth:]
                return

    def _end_block(self) -> None:
        words = html.unescape("".join(self.parts)).split()
        if words:
            _, framed, article, _ = self.open[-1]
            self.texts.append(" ".join(words))
            self.words.append(len(words))
            self.linked.append(min(len(words), len(html.unescape(" ".join(self.link_parts)).split())))
            self.framed.append(framed)
            self.article.append(article and not framed)
            self.heading.append(self.in_heading)
        self.parts, self.link_parts = [], []


def main_text(page: str, tree) -> str:
    """The blocks of a page that ``tree`` takes for its main text, one a line."""
    blocks = _Blocks(page)
    if not blocks.texts:
        return ""
    rows = features(blocks.words, blocks.linked, blocks.framed, blocks.article, blocks.heading).tolist()
    return "\n".join([text for text, row in zip(blocks.texts, rows, strict=True) if _is_main(tree, row)])


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``id, url, text`` of each row of ``pages``.

    ``text`` has the blocks of the main text in page order, joined by line
    feeds, with character references decoded and white space inside a block
    turned into one space.  It is empty for a null or empty page and for one
    without main text.  Unclosed and stray tags are tolerated.  Rows with null or
    repeated ids are read like any other; other columns play no part.
    """
    tree = fit_tree(*labelled_blocks())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", tree) for page in batch["html"]]
            yield pa.record_batch({"id": batch["id"], "url": batch["url"], "text": pa.array(texts, pa.string())})

    rows = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(url_col).cast("string").alias("url"),
        F.col(html_col).cast("string").alias("html"),
    )
    return rows.mapInArrow(extract, "id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    found = extract_main_text(read_table(spark, data_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))

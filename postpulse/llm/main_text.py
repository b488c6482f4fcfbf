"""The main text of web pages.

A page is read into its block elements. Boosted trees score each element
from its subtree's text and link density, the words in its attributes, its
depth and its siblings. Decoding goes from the leaves up and then down: an
element's score takes in that of its best-filled children, and what stands in
a left-out element is left out with it, so no choice contradicts another.

The trees are fitted on ``TRAINING_PAGES`` generated layouts
(``page_layouts``), once per run.

Defined results: a null or empty page gives an empty text; broken markup is
read as far as it goes; repeated rows give repeated results; an empty table
gives an empty result.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.boosting import BoostedTrees
from postpulse.llm.page_layouts import EXTRA_MARK, MAIN_MARK, labelled_page
from postpulse.llm.texts import table, text_of

TRAINING_PAGES = 800
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea)(?=[\s/>])[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
# What stands in these is no text of the page, if they are closed.
HIDDEN = {"noscript", "template", "svg", "iframe", "object", "select", "button"}
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "pre", "blockquote", "figcaption"}
BLOCKS = TEXT_BLOCKS | {
    "address", "article", "aside", "body", "center", "details", "div", "dl", "fieldset", "figure", "footer", "form", "header",
    "hr", "html", "head", "main", "menu", "nav", "ol", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}
GROUPS = [{"article", "main"}, {"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"form", "fieldset"}, {"ul", "ol", "dl", "table"}, TEXT_BLOCKS]
ASIDE_WORDS = re.compile(
    r"\b(nav\w*|menu|breadcrumbs?|topnav|masthead|header|banner|footer|bottom|copyright|legal|side|sidebar|related|recommended|widgets?|ads?|adverts?|advertisement|"
    r"sponsor\w*|promos?|cookies?|consent|notices?|alerts?|popup|modal|newsletter|subscribe|login|signup|search|comments?|reply|replies|discussion|share|social|tags|tools|follow)\b"
)
MAIN_WORDS = re.compile(r"\b(article|content|main|post|entry|story|body|text)\b")


def hidden_parts(tokens: list[tuple]) -> dict[int, int]:
    """First and last token of each closed element of ``HIDDEN``. A closing tag
    ends the last open element of its name; one left open hides nothing."""
    opened, parts = {tag: [] for tag in HIDDEN}, {}
    for i, (_, closing, tag, attributes, _) in enumerate(tokens):
        if tag and (tag := tag.lower()) in HIDDEN:
            if not closing:
                if not attributes.endswith("/"):
                    opened[tag].append(i)
            elif opened[tag]:
                parts[opened[tag].pop()] = i
    return parts


class Page:
    """Block elements in page order: tag, parent, depth, attributes, and the
    texts that stand directly in them as (element, text, characters in links)."""

    def __init__(self, source: str) -> None:
        self.tags, self.parents, self.attributes = ["body"], [-1], [""]
        self.texts: list[tuple[int, str, int]] = []
        path, held, linked, in_link = [0], [], 0, False

        def flush() -> None:
            nonlocal held, linked
            text = " ".join(html.unescape("".join(held)).split()) if held else ""
            if text:
                self.texts.append((path[-1], text, min(linked, len(text))))
            held, linked = [], 0

        tokens = [m.groups() for m in TOKEN.finditer(source)]
        hidden, hidden_to = hidden_parts(tokens), -1
        for i, (_, closing, tag, attributes, text) in enumerate(tokens):
            hidden_to = max(hidden_to, hidden.get(i, -1)) if i > hidden_to else hidden_to
            if i <= hidden_to:
                continue
            if text is not None:
                held.append(text)
                linked += len(text) if in_link else 0
                continue
            tag = (tag or "").lower()
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                held.append(" ")
            elif tag in BLOCKS:
                flush()
                if closing:
                    for at in range(len(path) - 1, 0, -1):
                        if self.tags[path[at]] == tag:
                            del path[at:]
                            break
                elif tag not in ("html", "head", "body", "hr"):
                    # A paragraph ends where the next block starts, a list item at the next one.
                    while len(path) > 1 and (self.tags[path[-1]] in ("p", "h1", "h2", "h3", "h4", "h5", "h6") or self.tags[path[-1]] == tag and tag in TEXT_BLOCKS):
                        path.pop()
                    self.tags.append(tag)
                    self.parents.append(path[-1])
                    self.attributes.append(attributes.lower())
                    path.append(len(self.tags) - 1)
        flush()

    def features(self) -> np.ndarray:
        n = len(self.tags)
        own = np.zeros((n, 4))
        for at, text, linked in self.texts:
            own[at] += (len(text), linked, 1, sum(map(text.count, ".,!?;:")))
        tree = np.column_stack([own, np.ones(n)])
        depth, order, children = np.zeros(n), np.zeros(n), np.zeros(n)
        names = [re.sub(r"[_\d-]+", " ", a) for a in self.attributes]
        aside = np.array([bool(ASIDE_WORDS.search(a)) for a in names], dtype=float)
        # Blocks beside the article are named for what they are; a name with
        # more words in it may be a heading of the article.
        words = np.array([len(re.findall(r"\w+", "".join(re.findall(r"(?:id|class)\s*=\s*([\"'][^\"']*|[^\s>]+)", a)))) for a in names], dtype=float)
        main = np.array([bool(MAIN_WORDS.search(a)) for a in names], dtype=float)
        tags = np.array([[t in g for g in GROUPS] for t in self.tags], dtype=float)
        # Only what can hold blocks says something about them.
        above_aside, above_main = aside * (1 - tags[:, 7]), np.maximum(main, tags[:, 0])
        above_tags = tags[:, 1:6].max(1)
        for i in range(1, n):
            p = self.parents[i]
            depth[i], order[i] = depth[p] + 1, children[p]
            children[p] += 1
            above_aside[i], above_main[i] = max(above_aside[i], above_aside[p]), max(above_main[i], above_main[p])
            above_tags[i] = max(above_tags[i], above_tags[p])
        for i in range(n - 1, 0, -1):
            tree[self.parents[i]] += tree[i]
        parent = np.maximum(self.parents, 0)
        chars, linked, blocks, marks, size = tree.T
        derived = [
            np.log1p(chars), linked / (chars + 1), chars / (size + 1), chars / (blocks + 1), marks / (chars + 1), np.log1p(size), depth,
            order / np.maximum(children[parent], 1), np.log1p(children[parent]), np.log1p(children), chars / (chars[parent] + 1), chars / (chars[0] + 1),
            aside, main, above_aside, above_main, above_tags, words,
        ]
        return np.column_stack([*derived, tags])

    def main_text(self, scores: np.ndarray) -> str:
        """Join the texts whose elements are kept with all their ancestors."""
        chars = np.zeros(len(self.tags))
        for at, text, _ in self.texts:
            chars[at] += len(text)
        total, below = chars.copy(), np.zeros(len(chars))
        for i in range(len(chars) - 1, 0, -1):
            total[self.parents[i]] += total[i]
        value = scores.copy()
        for i in range(len(chars) - 1, 0, -1):
            value[i] += below[i] / max(total[i], 1)
            below[self.parents[i]] += total[i] * max(value[i], 0)
        kept = np.ones(len(chars), dtype=bool)
        for i in range(1, len(chars)):
            kept[i] = kept[self.parents[i]] and value[i] > 0
        # Bare text in the body belongs to the article only if nothing else does.
        kept[0] = not kept[1:].any()
        return "\n".join(text for at, text, _ in self.texts if kept[at])


def labelled(source: str) -> tuple[Page, np.ndarray]:
    """A generated page without its marks, and which elements are main text:
    the article, what holds it, and all in it but inserted blocks."""
    page = Page(source)
    marked = next(i for i, a in enumerate(page.attributes) if MAIN_MARK in a)
    good = np.zeros(len(page.tags), dtype=bool)
    i = marked
    while i >= 0:
        good[i] = True
        i = page.parents[i]
    for i in range(marked + 1, len(page.tags)):
        good[i] = good[page.parents[i]] and page.parents[i] >= marked and EXTRA_MARK not in page.attributes[i]
    page.attributes = [a.replace(MAIN_MARK, "").replace(EXTRA_MARK, "") for a in page.attributes]
    return page, good


@lru_cache(maxsize=1)
def layout_model(pages: int = TRAINING_PAGES, seed: int = 1) -> BoostedTrees:
    """Fit the trees on generated pages."""
    rng = random.Random(seed)
    made = [labelled(labelled_page(rng)) for _ in range(pages)]
    return BoostedTrees(trees=60).fit(np.concatenate([page.features() for page, _ in made]), np.concatenate([good for _, good in made]).astype(float))


def extract(batches: Iterator[pd.DataFrame], model: BoostedTrees) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 200):
            part = batch.iloc[at : at + 200]
            pages = [Page(source) for source in part.html]
            scores = model.score(np.concatenate([p.features() for p in pages]))
            ends = np.cumsum([len(p.tags) for p in pages])
            texts = [p.main_text(s) for p, s in zip(pages, np.split(scores, ends[:-1]))]
            yield pd.DataFrame({"page_id": part.page_id, "url": part.url, "text": texts, "n_chars": list(map(len, texts))})


def main_texts(pages: DataFrame) -> DataFrame:
    """``text`` and ``n_chars`` of each row of ``pages`` (page_id, url, html)."""
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), text_of("html").alias("html"))
    return rows.mapInPandas(partial(extract, model=layout_model()), "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_texts(table(spark, folder, "pages"))

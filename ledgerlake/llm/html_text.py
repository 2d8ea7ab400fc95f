"""Main text of web pages: every block of a page is labelled as article or not.

A page becomes its sequence of text blocks. A bidirectional LSTM reads for each
block the tags and names above it and its words, so a block is judged by the whole
page around it. The network is fitted on composed pages whose parts are known.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ledgerlake.llm.block_labeller import BlockLabeller
from ledgerlake.llm.corpus import read_corpus, with_column

TRAINING_PAGES = 1_000
EPOCHS = 8
_PATH_SLOTS, _WORD_SLOTS = 128, 48
#: Blocks that the labeller reads at a time over all pages of a group.
_GROUP_BLOCKS = 20_000

#: Tags, or whole elements whose content is never shown as text.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?
    |<(script|style|title|template|noscript|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+>?)""",
    re.S | re.I | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PART = re.compile(r"[a-z]+")
#: Elements that do not interrupt a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr "
                   "math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics "
                   "object svg g path text tspan".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def text_blocks(page: str) -> list[tuple[str, tuple[str, ...], int]]:
    """The page's blocks in order: text, tags and names above it, and how many of its characters are links.

    Character references are decoded and white space becomes single spaces.
    Unclosed and stray tags are tolerated: a closing tag ends all that was opened
    inside its element, and a new block ends an open paragraph.
    """
    blocks: list[tuple[str, tuple[str, ...], int]] = []
    above: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = last = 0

    def close_block() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(parts)).split()):
            blocks.append((text, tuple(name for tag, names in above if tag not in INLINE for name in (tag, *names)), linked))
        parts.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if any(tag == "a" for tag, _ in above):
            linked += len(text)

    for m in _MARKUP.finditer(page):
        if m.start() > last:
            read(page[last : m.start()])
        last = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            close_block()
        if m[2]:
            if any(t == tag for t, _ in above):
                while above.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            if tag not in INLINE and any(t == "p" for t, _ in above):
                while above.pop()[0] != "p":
                    pass
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(m[4])).lower() if "=" in m[4] else ""
            above.append((tag, tuple(f".{n}" for n in _NAME_PART.findall(names))))
    read(page[last:])
    close_block()
    return blocks


@lru_cache(maxsize=10_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    v = np.zeros(_PATH_SLOTS, np.float32)
    v[[crc32(name.encode()) % _PATH_SLOTS for name in path]] = 1
    return v


def block_vectors(blocks: list[tuple[str, tuple[str, ...], int]]) -> np.ndarray:
    """One row per block: hashed tag path, hashed words, and length, link share and sentence ends."""
    rows = np.zeros((len(blocks), _PATH_SLOTS + _WORD_SLOTS + 3), np.float32)
    for row, (text, path, linked) in zip(rows, blocks):
        words = text.lower().split()
        row[:_PATH_SLOTS] = _path_vector(path)
        slots = np.bincount([crc32(w.encode()) % _WORD_SLOTS for w in words], minlength=_WORD_SLOTS)
        row[_PATH_SLOTS:-3] = np.minimum(1.0, slots / len(words) ** 0.5 * 0.5)
        row[-3:] = np.log1p(len(words)) / 5, min(1.0, linked / len(text)), min(1.0, 5 * text.count(".") / len(words))
    return rows


#: Names that sites give to the parts around an article, with words often found there.
SURROUNDINGS = {
    "nav": ("nav menu navigation navbar breadcrumb topnav links", "home about contact products archive login"),
    "header": ("header masthead banner top branding logo", "welcome search subscribe edition"),
    "footer": ("footer bottom copyright legal colophon", "© copyright reserved privacy terms imprint"),
    "aside": ("sidebar related widget aside recommended popular trending", "related popular read more also latest"),
    "notice": ("notice cookie alert consent gdpr warning message popup", "cookies accept we use notice browser"),
    "ad": ("ad ads advert advertisement sponsored promo banner", "buy sale offer now advertisement sponsored"),
    "form": ("form newsletter signup search login subscribe", "email name submit send password"),
    "comments": ("comments comment replies discussion responses disqus", "reply says comment ago wrote posted"),
    "share": ("share social toolbar tags meta", "share tweet print facebook tags"),
}
ARTICLES = ("article", "main", "div content", "div article body", "div post entry", "section story text", "div main", "body")


def composed_page(rng: random.Random) -> tuple[str, list[bool]]:
    """A page of invented text in a random layout, and for each of its blocks whether it is article text."""
    labels: list[bool] = []

    def word() -> str:
        return "".join(rng.choice("aeiouöé" if i % 2 else "bcdfghklmnprstvwz") for i in range(rng.randint(2, 9)))

    def sentence(extra: str = "") -> str:
        words = [word() for _ in range(int(rng.expovariate(1 / 14)) + 1)] + rng.sample(extra.split(), min(2, len(extra.split())))
        rng.shuffle(words)
        return " ".join(words).capitalize() + rng.choice([".", ".", ".", "", "!"])

    def block(tag: str, text: str, article: bool) -> str:
        labels.append(article)
        return f"<{tag}>{text}" + (f"</{tag}>" if rng.random() < 0.9 or tag not in ("p", "li") else "")

    def surrounding(kind: str) -> str:
        names, extra = SURROUNDINGS[kind]
        tag = kind if kind in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.7 else rng.choice(["div", "div", "section"])
        named = "" if tag == kind and rng.random() < 0.5 else f' {rng.choice(["class", "id"])}="{"-".join(rng.sample(names.split(), rng.choice([1, 1, 2])))}"'
        extra = extra if rng.random() < 0.6 else ""
        if kind == "nav" or rng.random() < 0.2:
            inner = "<ul>" + "".join(block("li", f'<a href="#">{word()}</a>', False) for _ in range(rng.randint(1, 7))) + "</ul>"
        elif rng.random() < 0.4:
            labels.append(False)
            inner = sentence(extra)
        else:
            inner = "".join(block(rng.choice(["p", "p", "div", "h3"]), " ".join(sentence(extra) for _ in range(rng.randint(1, 4))), False)
                            for _ in range(rng.randint(1, 6 if kind == "comments" else 2)))
        return f"<{tag}{named}>{inner}</{tag}>"

    def article() -> str:
        out = [block(rng.choice(["h1", "h1", "h2"]), sentence(), True)] if rng.random() < 0.8 else []
        for _ in range(int(rng.expovariate(1 / 6)) + 1):
            tag = rng.choice(["p"] * 9 + ["h2", "li", "blockquote", "pre", "td", "div"])
            text = " ".join(sentence() for _ in range(int(rng.expovariate(1 / 3)) + 1))
            out.append(block(tag, f"<b>{text}" if rng.random() < 0.1 else text, True))
            if rng.random() < 0.05:
                out.append("</p>" + surrounding(rng.choice(["ad", "aside", "share", "form", "notice"])))
        return "".join(out)

    before = [k for k in ("notice", "header", "nav", "ad", "form", "aside", "share") if rng.random() < 0.4]
    after = [k for k in ("share", "comments", "aside", "ad", "form", "notice", "footer") if rng.random() < 0.4]
    rng.shuffle(before)
    if rng.random() < 0.5:
        rng.shuffle(after)
    tag, *names = rng.choice(ARTICLES).split()
    opening = f'<{tag} class="{" ".join(names)}">' if names else f"<{tag}>"
    top = "".join(map(surrounding, before))
    middle = article() if tag == "body" else f"{opening}{article()}</{tag}>"
    inner = top + middle + "".join(map(surrounding, after))
    wrapped = f'<div class="{rng.choice(["page", "wrapper", "container"])}">{inner}</div>' if rng.random() < 0.3 else inner
    return f"<html><head><title>{word()}</title></head><body>{wrapped}</body></html>", labels


def fit_labeller(pages: int = TRAINING_PAGES, epochs: int = EPOCHS, seed: int = 3) -> BlockLabeller:
    """Fit the network on composed pages; the same seed gives the same network."""
    rng = random.Random(seed)
    composed = [composed_page(rng) for _ in range(pages)]
    composed.sort(key=lambda page: len(page[1]))
    sequences, labels = [], []
    for page, known in composed:
        blocks = text_blocks(page)
        if len(blocks) == len(known):
            sequences.append(block_vectors(blocks))
            labels.append(np.array(known, np.float32))
    model = BlockLabeller(sequences[0].shape[1])
    model.fit(sequences, labels, epochs)
    return model


def main_texts(pages: list[str | None], model: BlockLabeller) -> list[str]:
    """The article text of each page, its blocks joined by one space; empty if there is none."""
    blocks = [text_blocks(page or "") for page in pages]
    texts = [""] * len(pages)
    waiting = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: len(blocks[i]))
    while waiting:
        size = max(1, min(len(waiting), _GROUP_BLOCKS // len(blocks[waiting[-1]])))  # pages of like length together
        group, waiting = waiting[-size:], waiting[:-size]
        for i, chances in zip(group, model.predict([block_vectors(blocks[i]) for i in group])):
            texts[i] = " ".join(block[0] for block, chance in zip(blocks[i], chances) if chance >= 0.5)
    return texts


def with_main_text(pages: DataFrame, model: BlockLabeller, html_column: str = "html") -> DataFrame:
    """Replace the HTML column by ``text``, the article alone; a null page gives an empty text."""
    pages = pages.select(*(c for c in pages.columns if c != "text" or c == html_column))
    shared = pages.sparkSession.sparkContext.broadcast(model)
    at = pages.columns.index(html_column)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                texts = main_texts(batch.column(at).to_pylist(), shared.value)
                yield with_column(batch.remove_column(at), ["text"], [pa.array(texts, pa.string())])

    schema = StructType([f for f in pages.schema if f.name != html_column]).add("text", StringType())
    return pages.mapInArrow(extract, schema)


def main_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every stored page and its number of characters."""
    pages = read_corpus(spark, root, "pages").select("page_id", "url", "html")
    return with_main_text(pages, fit_labeller()).withColumn("n_chars", F.char_length("text").cast("long"))

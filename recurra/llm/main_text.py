"""Main text of web pages, found by a recurrent network that labels their blocks.

A page is cut into blocks of text, each with the tags and class names above it.  A
bidirectional LSTM reads the whole sequence of blocks, as hashed tags and words, and labels
each as main text or not.  It learns from pages that mark their article, some of them
rewritten with other markup and with the menus, notices, forms and comments that such pages
lack, so that it also reads pages that mark nothing.
"""

from __future__ import annotations

import functools
import html
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.text import table

# Pages that the network learns from, about, and characters of the longest one among them.
TRAINING_PAGES = 200
TRAINING_CHARS = 50_000
PATH_SLOTS, WORD_SLOTS, HIDDEN = 192, 64, 16
PAGES_PER_BATCH = 128
# Blocks, padding included, that the network reads together; a longer page is read alone.
BLOCKS_AT_ONCE = 8192

# Quotes count only where a value starts.  No choice is ever taken back, and a tag ends where
# the next one starts, so unclosed tags take no longer than others.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|template|noscript|textarea|select)\b[^<>]*+>.*?(?:</\1\s*>|$)|<[!?][^<>]*+>"
    r"|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^=<>]|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>|([^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_INLINE = set("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time u "
              "var wbr img ins del label tt big".split())
_EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
# A start tag of these ends an open one of the same kind.
_CLOSES = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
           "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}

Block = tuple[tuple[str, ...], str]


def page_blocks(source: str) -> list[Block]:
    """Blocks in page order: the tags and names above each, and its text with single blanks."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []

    def end_block() -> None:
        found = " ".join(html.unescape("".join(text)).split())
        if found:
            blocks.append((tuple(name for tag, names in stack if tag not in _INLINE for name in names), found))
        text.clear()

    for match in _TOKEN.finditer(source):
        _, close, tag, attributes, characters = match.groups()
        if characters is not None:
            text.append(characters)
        elif tag is not None:
            tag = tag.lower()
            if tag not in _INLINE:
                end_block()
            if close:
                if any(tag == open_tag for open_tag, _ in stack):
                    while stack.pop()[0] != tag:
                        pass
            elif tag not in _EMPTY and not attributes.endswith("/"):
                if tag in _CLOSES:
                    at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in _INLINE), -1)
                    if at >= 0 and stack[at][0] in _CLOSES[tag]:
                        del stack[at:]
                names = " ".join(filter(None, (x for found in _NAMES.findall(attributes) for x in found)))
                stack.append((tag, (tag, *(f".{n}" for n in re.split(r"[\s_-]+", names.lower()) if n))))
    end_block()
    return blocks


@functools.lru_cache(1 << 16)
def _word_slot(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % WORD_SLOTS


def features(blocks: list[Block]) -> np.ndarray:
    """Hashed tags and words of each block, and its length."""
    out = np.zeros((len(blocks), PATH_SLOTS + WORD_SLOTS + 1), np.float32)
    paths: dict[tuple[str, ...], list[int]] = {}
    for row, (path, text) in enumerate(blocks):
        if path not in paths:
            paths[path] = [zlib.crc32(name.encode()) % PATH_SLOTS for name in path]
        out[row, paths[path]] = 1
        words = text.lower().split()
        found = np.bincount(np.fromiter(map(_word_slot, words), np.int64, len(words)), minlength=WORD_SLOTS)
        out[row, PATH_SLOTS:-1] = found * (0.3 / np.sqrt(len(words)))
        out[row, -1] = np.log1p(len(words)) / 4
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class BlockLabeller:
    """Bidirectional LSTM with one output for each block; sequences are padded behind their end."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        size = PATH_SLOTS + WORD_SLOTS + 1
        self.weights = {"out": rng.normal(0, 0.3, 2 * HIDDEN).astype(np.float32), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.weights[f"x{way}"] = rng.normal(0, 0.1, (size, 4 * HIDDEN)).astype(np.float32)
            self.weights[f"h{way}"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32)
            self.weights[f"b{way}"] = np.repeat([0, 1, 0, 0], HIDDEN).astype(np.float32)

    def _read(self, x: np.ndarray, mask: np.ndarray, way: str):
        """Hidden states over the sequence, and what the gradient needs."""
        w, n = self.weights, HIDDEN
        gates = x @ w[f"x{way}"] + w[f"b{way}"]
        h = c = np.zeros((x.shape[1], n), np.float32)
        states, kept = np.zeros((*x.shape[:2], n), np.float32), {}
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            a = gates[t] + h @ w[f"h{way}"]
            i, f, o, g = _sigmoid(a[:, :n]), _sigmoid(a[:, n:2 * n]), _sigmoid(a[:, 2 * n:3 * n]), np.tanh(a[:, 3 * n:])
            live, before = mask[t][:, None], (h, c)
            c = np.where(live, f * c + i * g, c)
            h = np.where(live, o * np.tanh(c), h)
            states[t], kept[t] = h, (i, f, o, g, c, *before, live)
        return states, kept

    def scores(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Probability that each block, by position and page, is main text."""
        both = np.concatenate([self._read(x, mask, way)[0] for way in "fb"], axis=2)
        return _sigmoid(both @ self.weights["out"] + self.weights["bias"])

    def gradient(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy over all blocks."""
        w, n = self.weights, HIDDEN
        read = {way: self._read(x, mask, way) for way in "fb"}
        both = np.concatenate([read[way][0] for way in "fb"], axis=2)
        wrong = (_sigmoid(both @ w["out"] + w["bias"]) - labels) * mask / mask.sum()
        out = {"out": np.einsum("tb,tbh->h", wrong, both), "bias": wrong.sum(keepdims=True)[0]}
        for at, way in enumerate("fb"):
            kept, steps = read[way][1], range(len(x) - 1, -1, -1) if way == "f" else range(len(x))
            da, dh, dc = np.zeros((*x.shape[:2], 4 * n), np.float32), 0.0, 0.0
            dw = np.zeros_like(w[f"h{way}"])
            for t in steps:
                i, f, o, g, c, h_before, c_before, live = kept[t]
                dh = dh + wrong[t][:, None] * w["out"][at * n:(at + 1) * n]
                squashed = np.tanh(c)
                dcell = np.where(live, dc + dh * o * (1 - squashed**2), 0)
                a = np.concatenate([dcell * g * i * (1 - i), dcell * c_before * f * (1 - f),
                                    np.where(live, dh * squashed, 0) * o * (1 - o), dcell * i * (1 - g**2)], axis=1)
                da[t], dw = a, dw + h_before.T @ a
                dh, dc = np.where(live, a @ w[f"h{way}"].T, dh), np.where(live, dcell * f, dc)
            out |= {f"x{way}": np.einsum("tbd,tbg->dg", x, da, optimize=True), f"h{way}": dw, f"b{way}": da.sum((0, 1))}
        return out

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 12, rate: float = 0.01) -> None:
        """Adam steps over batches of pages (features, labels) of like length."""
        pages = sorted(pages, key=lambda p: len(p[0]))
        batches = [padded([x for x, _ in pages[i:i + 32]], [y for _, y in pages[i:i + 32]])
                   for i in range(0, len(pages), 32)]
        mean, spread = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in "ab")
        rng, step = np.random.default_rng(3), 0
        for _ in range(rounds):
            for i in rng.permutation(len(batches)):
                step += 1
                for k, g in self.gradient(*batches[i]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    spread[k] = 0.99 * spread[k] + 0.01 * g * g
                    self.weights[k] = (self.weights[k] - rate * (mean[k] / (1 - 0.9**step))
                                       / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)


def padded(pages: list[np.ndarray], labels: list[np.ndarray] | None = None):
    """Pages side by side, position first, with a mask of real blocks and their labels."""
    longest = max(map(len, pages))
    x = np.zeros((longest, len(pages), PATH_SLOTS + WORD_SLOTS + 1), np.float32)
    mask, y = np.zeros((longest, len(pages)), np.float32), np.zeros((longest, len(pages)), np.float32)
    for i, page in enumerate(pages):
        x[:len(page), i], mask[:len(page), i] = page, 1
        if labels is not None:
            y[:len(page), i] = labels[i]
    return (x, mask > 0) if labels is None else (x, mask > 0, y)


# Markup that pages use for their article, and for what is around and inside it.
ARTICLES = ["article", "main", "div .content", "div .post", "div .article .body", "div .entry", "section .story"]
AROUND = ["nav", "header", "footer", "aside", "form", "div .ad", "div .menu", "div .sidebar", "div .cookie .notice",
          "div .banner", "div .comments", "section .comments", "div .comment", "ul .comment .list", "div .related",
          "div .advert", "div .promo", "div .footer", "div .header", "div .nav", "div .newsletter", "div .share",
          "div .breadcrumbs", "div .notice", "div .widget", "div .login"]
INSIDE = ["p", "h1", "h2", "h3", "ul li", "blockquote", "pre", "table tr td", "figure figcaption", "div"]
_OUTSIDE = {name.split()[-1] for name in AROUND} | {"head", "title", "button"}


def marked_article(blocks: list[Block]) -> np.ndarray:
    """Labels of a page's blocks: those in its marked article, or all if it marks none, but nothing around it."""
    inside = [bool({"article", "main"} & set(path)) for path, _ in blocks]
    return np.array([(held or not any(inside)) and not _OUTSIDE & set(path)
                     for held, (path, _) in zip(inside, blocks)], np.float32)


def rewritten(blocks: list[Block], labels: np.ndarray, rng: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """The page with other markup for its article, and with more blocks around and in it."""
    article = ARTICLES[rng.integers(len(ARTICLES))].split()
    texts = [text for _, text in blocks]
    out: list[Block] = []
    kinds: list[float] = []

    def extra(above: tuple[str, ...]) -> None:
        around = AROUND[rng.integers(len(AROUND))].split()
        for _ in range(rng.integers(1, 5)):
            words = texts[rng.integers(len(texts))].split()
            inner = INSIDE[rng.integers(len(INSIDE))].split() if rng.random() < 0.7 else []
            out.append(((*above, *around, *inner), " ".join(words[:rng.integers(1, 60)])))
            kinds.append(0.0)

    for (path, text), label in zip(blocks, labels):
        if rng.random() < 0.12:
            extra(("html", "body", *article) if label and rng.random() < 0.5 else ("html", "body"))
        if label:
            inner = INSIDE[rng.integers(len(INSIDE))].split() if rng.random() < 0.3 else path[-1:]
            path = ("html", "body", *article, *inner)
        out.append((path, text))
        kinds.append(float(label))
    extra(("html", "body", *article) if rng.random() < 0.5 else ("html", "body"))
    return out, np.array(kinds, np.float32)


def learn_labeller(pages: DataFrame) -> BlockLabeller:
    """A labeller trained on about TRAINING_PAGES pages that mark their article, drawn by a hash of page_id.

    Where no page does, it learns from pages that mark what is around theirs.
    """
    usable = pages.where(F.length("html") <= TRAINING_CHARS).select("page_id", "html")
    marked = usable.where("html rlike '(?i)<(article|main)[ >]'")
    if marked.isEmpty():
        marked = usable
    share = int(1_000_000 * TRAINING_PAGES / max(1, marked.count())) + 1
    drawn = marked.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < share).orderBy("page_id").limit(2 * TRAINING_PAGES)
    rng, examples = np.random.default_rng(1), []
    for row in drawn.collect():
        blocks = page_blocks(row.html)
        if blocks:
            labels = marked_article(blocks)
            examples.append((features(blocks), labels))
            for _ in range(3):
                changed, kinds = rewritten(blocks, labels, rng)
                examples.append((features(changed), kinds))
    labeller = BlockLabeller()
    if examples:
        labeller.fit(examples)
    return labeller


def main_texts(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Columns page_id, url, text and n_chars; null or empty html, or a page without main text, gives ''."""
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, PAGES_PER_BATCH):
                batch = whole.slice(at, PAGES_PER_BATCH)
                cut = [page_blocks(source or "") for source in batch.column("html").to_pylist()]
                texts = [""] * len(cut)
                # Pages of like length are read together, so padding stays short.
                order = sorted((i for i, blocks in enumerate(cut) if blocks), key=lambda i: len(cut[i]))
                while order:
                    n = 1
                    while n < min(32, len(order)) and (n + 1) * len(cut[order[n]]) <= BLOCKS_AT_ONCE:
                        n += 1
                    group, order = order[:n], order[n:]
                    scores = shared.value.scores(*padded([features(cut[i]) for i in group]))
                    for column, i in enumerate(group):
                        texts[i] = " ".join(t for (_, t), s in zip(cut[i], scores[:, column]) if s > 0.5)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                     pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    pages = table(spark, tables_dir, "pages")
    return main_texts(pages, learn_labeller(pages))

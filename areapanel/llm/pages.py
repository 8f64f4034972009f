"""Main text of web pages by a recurrent block labeller.

A page is cut into leaf blocks of text.  Each block is described by the
elements around it (names and the words of class, id and role), by its hashed
words and by a few measures.  A bidirectional LSTM reads the blocks of a page
in both directions and says for each whether it belongs to the article, so a
block is judged by the whole document around it.  The network is small, runs
in numpy, and is trained on page layouts that are composed here with known
roles; it never depends on the pages that it labels.
"""

from __future__ import annotations

import html
import math
import random
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATH_BITS, WORD_BITS, MEASURES, HIDDEN = 9, 5, 4, 16
WIDTH = (1 << PATH_BITS) + (1 << WORD_BITS) + MEASURES
LAYOUTS, PASSES, BATCH = 900, 6, 30
CELLS = 20_000

SKIPPED = "script|style|noscript|template|svg|title|iframe|object|textarea|select"
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>"""
    rf"|<({SKIPPED})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-z][^>]*>|<[!?][^>]*>""", re.S | re.I)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split())
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Words in class names, ids and roles of the parts around an article, and elements that often hold them.
AROUND = {
    "menu": ("nav ul div header", "nav navigation menu navbar breadcrumb topbar links toc pagination"),
    "header": ("header div", "header masthead banner branding logo top site"),
    "footer": ("footer div", "footer bottom copyright colophon legal imprint contentinfo"),
    "sidebar": ("aside div section", "sidebar aside complementary widget related recommended popular trending rail"),
    "notice": ("div section aside", "cookie consent notice gdpr alert popup modal overlay privacy message"),
    "advert": ("div aside section", "ad ads advert advertisement sponsored promo promotion banner adsense"),
    "form": ("form div section", "form search login newsletter subscribe signup contact feedback register"),
    "comments": ("section div ol", "comments comment reply replies discussion respond thread disqus responses"),
    "sharing": ("div ul", "share social sharing follow buttons tags meta toolbar author byline"),
}
ARTICLE = "article content post entry story body text main page single blog news hentry maincontent"
TYPICAL = ("home about contact privacy terms cookies accept subscribe newsletter login register search menu share "
           "reply comments copyright rights reserved sponsored advertisement related popular read more next previous")


def blocks_of(page: str) -> list[tuple[str, tuple[str, ...], int]]:
    """Leaf blocks of a page in order: text, names of the elements around it, characters inside links."""
    found, stack, parts, linked, in_link, at = [], [], [], 0, False, 0

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            found.append((text, tuple(name for _, names in stack for name in names), linked))
        parts, linked = [], 0

    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            parts.append(page[at:tag.start()])
            linked += (tag.start() - at) * in_link
        at, name = tag.end(), (tag[3] or "").lower()
        if name == "a":
            in_link = not tag[2]
        elif name == "br":
            parts.append(" ")
        elif name in BLOCK_TAGS:
            close()
            in_link = False
            if tag[2]:
                depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
                if depth is not None:
                    del stack[depth:]
            else:
                if stack and stack[-1][0] == "p":
                    stack.pop()
                if name != "hr":
                    words = [w.lower() for value in NAMED.findall(tag[4]) for w in NAME_WORD.findall(value)]
                    stack.append((name, (f"<{name}>", *words)))
    parts.append(page[at:])
    close()
    return found


@lru_cache(maxsize=1 << 16)
def slot(name: str, bits: int) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) * 0x9E3779B1 % (1 << 32) >> (32 - bits)


def describe(blocks: list[tuple[str, tuple[str, ...], int]]) -> np.ndarray:
    """One row of features for each block."""
    out = np.zeros((len(blocks), WIDTH), np.float32)
    for row, (text, names, linked) in zip(out, blocks, strict=True):
        for name in names:
            row[slot(name, PATH_BITS)] = 1
        words = text.lower().split()
        for word in words:
            row[(1 << PATH_BITS) + slot(word, WORD_BITS)] += 1 / len(words)
        row[-MEASURES:] = (1, math.log1p(len(text)) / 8, min(1, linked / len(text)), text[-1] in ".!?:\"”")
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def run_cells(x: np.ndarray, real: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """One direction of the network over (time, page, feature); padding keeps the state at zero."""
    steps, pages, _ = x.shape
    h, c = np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32)
    driven = (x.reshape(-1, x.shape[2]) @ w).reshape(steps, pages, -1)
    states, trace = np.zeros((steps, pages, HIDDEN), np.float32), []
    for t in range(steps):
        z = driven[t] + h @ u
        i, f, o = np.split(sigmoid(z[:, :3 * HIDDEN]), 3, axis=1)
        g, before, keep = np.tanh(z[:, 3 * HIDDEN:]), (h, c), real[t][:, None]
        c = (f * c + i * g) * keep
        tanh_c = np.tanh(c)
        h = o * tanh_c * keep
        states[t] = h
        trace.append((i, f, o, g, tanh_c, *before, keep))
    return states, trace


def push_back(x: np.ndarray, u: np.ndarray, trace: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of one direction's weights from those of its states."""
    d_u, d_z = np.zeros_like(u), np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
    d_h, d_c = np.zeros_like(wanted[0]), np.zeros_like(wanted[0])
    for t in range(len(trace) - 1, -1, -1):
        i, f, o, g, tanh_c, h_before, c_before, keep = trace[t]
        d_h = (d_h + wanted[t]) * keep
        d_c = (d_c + d_h * o * (1 - tanh_c**2)) * keep
        z = np.concatenate([d_c * g * i * (1 - i), d_c * c_before * f * (1 - f), d_h * tanh_c * o * (1 - o),
                            d_c * i * (1 - g**2)], axis=1)
        d_z[t], d_u = z, d_u + h_before.T @ z
        d_h, d_c = z @ u.T, d_c * f
    return x.reshape(-1, x.shape[2]).T @ d_z.reshape(-1, 4 * HIDDEN), d_u


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), WIDTH), np.float32)
    real = np.zeros(x.shape[:2], np.float32)
    for i, page in enumerate(pages):
        x[:len(page), i], real[:len(page), i] = page, 1
    return x, real


def chances(model: list[np.ndarray], x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, tuple]:
    w1, u1, w2, u2, out = model
    ahead, trace1 = run_cells(x, real, w1, u1)
    back, trace2 = run_cells(x[::-1], real[::-1], w2, u2)
    both = np.concatenate([ahead, back[::-1], np.ones((*real.shape, 1), np.float32)], axis=2)
    return sigmoid(both @ out), (both, trace1, trace2)


def train_labeller(seed: int = 3) -> list[np.ndarray]:
    """Train the network on composed layouts; the same seed gives the same network."""
    chance, rng = random.Random(seed), np.random.default_rng(seed)
    pages = []
    for _ in range(LAYOUTS):
        blocks = blocks_of(compose_page(chance))
        labels = np.array([MARK in text for text, _, _ in blocks], np.float32)
        pages.append((describe([(text.replace(MARK, ""), *rest) for text, *rest in blocks]), labels))
    shapes = [(WIDTH, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN)] * 2 + [(2 * HIDDEN + 1,)]
    model = [rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes]
    mean, square, step = [np.zeros_like(m) for m in model], [np.zeros_like(m) for m in model], 0
    for _ in range(PASSES):
        order = rng.permutation(len(pages))
        for at in range(0, len(order), BATCH):
            chosen = [pages[i] for i in order[at:at + BATCH]]
            x, real = padded([p for p, _ in chosen])
            y = np.zeros_like(real)
            for i, (_, labels) in enumerate(chosen):
                y[:len(labels), i] = labels
            guess, (both, trace1, trace2) = chances(model, x, real)
            error = (guess - y) * real / real.sum()
            spread = error[:, :, None] * model[4]
            g1 = push_back(x, model[1], trace1, spread[:, :, :HIDDEN])
            g2 = push_back(x[::-1], model[3], trace2, spread[::-1, :, HIDDEN:2 * HIDDEN])
            step += 1
            for k, g in enumerate([*g1, *g2, np.tensordot(error, both, axes=([0, 1], [0, 1]))]):
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                model[k] -= 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


# Marks article text in composed pages; it is removed before the network sees a block.
MARK = "\x01"


def compose_page(chance: random.Random) -> str:
    """A made-up page for training: an article, whose blocks carry ``MARK``, among other parts."""
    letters = chance.sample("abcdefghijklmnopqrstuvwxyzäéñ", 12)
    vocabulary = ["".join(chance.choices(letters, k=chance.randint(1, 9))) for _ in range(chance.choice([15, 60, 200]))]

    def words(low: int, high: int, typical: float = 0.0) -> str:
        picked = [chance.choice(TYPICAL.split()) if chance.random() < typical else
                  vocabulary[int(len(vocabulary) * chance.random()**2)] for _ in range(chance.randint(low, high))]
        return " ".join(picked).capitalize() + chance.choice(["", ".", ".", "!"])

    def around(kind: str) -> str:
        tags, names = (x.split() for x in AROUND[kind])
        tag, name = chance.choice(tags), chance.choice(names)
        plain = tag in ("nav", "footer", "aside", "form", "header") and chance.random() < 0.5
        attribute = "" if plain else f' {chance.choice(["class", "id", "role"])}="{name}{chance.choice(["", "-box", " block", "-1"])}"'
        typical = chance.choice([0, 0, 0.5])
        inner = []
        for _ in range(chance.randint(1, 7 if kind in ("menu", "comments", "sidebar") else 3)):
            text = words(1, 4, typical) if kind in ("menu", "sharing") else words(1, 40, typical)
            item = f'<a href="#">{text}</a>' if kind in ("menu", "sharing") or chance.random() < 0.2 else text
            inner.append(chance.choice(["<li>{}</li>", "<p>{}</p>", "<div>{}</div>", "<h3>{}</h3>"]).format(item))
        if chance.random() < 0.4:
            inner = [words(2, 30, typical)]
        return f"<{tag}{attribute}>{''.join(inner)}</{tag}>"

    article = [f"<h1>{MARK}{words(2, 12)}</h1>"] if chance.random() < 0.8 else []
    for _ in range(chance.randint(1, 9)):
        shape = chance.choice(["<p>{}</p>"] * 6 + ["<p>{}", "<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>",
                                                   "<blockquote>{}</blockquote>", "<table><tr><td>{}</td></tr></table>",
                                                   "<pre>{}</pre>", "<div>{}</div>", "<p><a href='#'>{}</a></p>"])
        article.append(shape.format(MARK + words(*chance.choice([(1, 5), (8, 60), (20, 90)]))))
        if chance.random() < 0.1:
            article.append(around(chance.choice(["advert", "sharing", "sidebar", "form", "notice"])))
    tag = chance.choice(["article", "article", "main", "div", "section"])
    named = tag in ("div", "section") or chance.random() < 0.4
    name = f' {chance.choice(["class", "id"])}="{chance.choice(ARTICLE.split())}"' if named else ""
    body = f"<{tag}{name}>{''.join(article)}</{tag}>"
    if chance.random() < 0.3:
        body = f'<div class="{chance.choice(["wrapper", "container", "layout", "row", "page"])}">{body}{around("sidebar")}</div>'
    before = [around(k) for k in ("menu", "header", "notice", "advert", "form") if chance.random() < 0.45]
    after = [around(k) for k in ("comments", "sharing", "sidebar", "advert", "form", "notice", "footer")
             if chance.random() < 0.4]
    chance.shuffle(before)
    return f"<html><body>{''.join(before)}{body}{''.join(after)}</body></html>"


def main_texts(pages: list[str], model: list[np.ndarray]) -> list[str]:
    """Article text of each page, its blocks joined by an empty line."""
    blocks = [blocks_of(page) for page in pages]
    order = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: len(blocks[i]))
    out, at = [""] * len(pages), 0
    while at < len(order):
        end = at + 1
        while end < len(order) and len(blocks[order[end]]) * (end + 1 - at) <= CELLS:
            end += 1
        chosen = order[at:end]
        guess, _ = chances(model, *padded([describe(blocks[i]) for i in chosen]))
        for column, i in enumerate(chosen):
            out[i] = "\n\n".join(b[0] for b, p in zip(blocks[i], guess[:, column], strict=False) if p > 0.5)
        at = end
    return out


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page (page_id, url, html): page_id, url, text and n_chars.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by an empty line.  A null or empty page, or
    one without an article, has an empty text; equal pages get equal texts;
    other columns are ignored.
    """
    model = pages.sparkSession.sparkContext.broadcast(train_labeller())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                raw = [(x or b"").decode("utf-8", "replace") for x in part.column("html").to_pylist()]
                texts = main_texts(raw, model.value)
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("binary"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")

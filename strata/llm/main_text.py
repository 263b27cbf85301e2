"""Main text of web pages, by a recurrent network that labels every block.

A page is cut into leaf blocks: runs of text between block-level tags.  Each
block is described by its tag path (names, classes and ids of the elements
around it), its hashed words and its share of link text.  A bidirectional LSTM
in numpy reads all blocks of the page in order, from both ends, so every block
is judged in the context of the whole document, and marks it as main text or not.

The network learns from a bounded sample of pages that mark their article in
the markup.  So that it also knows what the sample lacks, blocks of other common
page parts are mixed in, and the article's own tag is often hidden from it.  Where no page
of the sample marks its article, all blocks outside known other parts count as main text.
"""

from __future__ import annotations

import math
import random
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import read_table, slices

PATH_SIZE, WORD_SIZE, HIDDEN = 96, 32, 24
INPUT = PATH_SIZE + WORD_SIZE + 3
SAMPLE = 400  # pages learnt from, at most
SAMPLE_BLOCKS = 60  # consecutive blocks learnt from each
STEPS = 400
_TOGETHER = 128  # pages read by the network at once
_FLAT = 1 << 14  # blocks, padding included, read at once

VOID = set("area base br col embed hr img input link meta source track wbr".split())
SILENT = set("script style template noscript title svg iframe object textarea select".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
_CELLS, _ROWS = ("td", "th"), ("thead", "tbody", "tfoot")
#: End tags may be left out: a new element ends open ones of the first names, but none around an open one of the second.
IMPLIED_END = {
    "li": (("li",), ("ul", "ol", "menu")), "option": (("option",), ("select", "datalist")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))), **dict.fromkeys(_CELLS, (_CELLS, ("tr", "table"))),
    "tr": ((*_CELLS, "tr"), ("table",)), **dict.fromkeys(_ROWS, ((*_CELLS, "tr", *_ROWS), ("table",)))}
ARTICLE = {"article", "main"}
#: Tags, classes and ids of page parts that are not main text.
OTHER_PARTS = [
    "nav", "header", "footer", "aside", "form", "div .ad", "div .advert", "div .ads", "div .banner", "div .sponsored",
    "div .promo", "div .sidebar", "div .menu", "div .navigation", "div .breadcrumb", "div .cookie", "div .notice",
    "div .consent", "div .popup", "div .newsletter", "div .subscribe", "div .share", "div .social", "div .related",
    "div .footer", "div .header", "div .copyright", "div .login", "div .search", "section .comments", "div .comment",
    "ol .comments", "div .comments", "div .replies", "div #comments", "div #sidebar", "div #footer", "div #header",
    "div #menu", "div #nav"]


_OTHER_MARKS = {m for part in OTHER_PARTS for m in part.split() if m not in ("div", "section", "ol")}


def _bits(marks: Iterable[str]) -> int:
    """Hashed positions of tags, classes and ids, as the bits of one number."""
    found = 0
    for mark in marks:
        found |= 1 << crc32(mark.encode()) % PATH_SIZE
    return found


class Place(NamedTuple):
    """What the elements down to some element say; its size doesn't grow with their number."""

    marks: int = 0  # hashed positions of all their marks
    hidden: int = 0  # the same if the article's own tag were a div
    article: Place | None = None  # the place of the outermost article tag
    other: bool = False  # within another part of the page

    def down(self, marks: Iterable[str]) -> Place:
        """The place of an element with these marks, its tag first, inside this one."""
        tag, *more = marks
        inner = Place(self.marks | _bits([tag]), self.hidden | _bits(["div" if tag in ARTICLE else tag]))
        return Place(inner.marks | _bits(more), inner.hidden | _bits(more),
                     self.article or (inner if tag in ARTICLE else None),
                     self.other or not _OTHER_MARKS.isdisjoint((tag, *more)))


@dataclass
class Block:
    place: Place
    text: str
    linked: int  # characters inside links


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []  # element names
        self.at: defaultdict[str, list[int]] = defaultdict(list)  # depths of the open elements of each name
        self.outer: list[int] = []  # depths of the open block-level elements
        self.places: list[Place] = []  # of the open elements
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.place = Place()
        self.linked = self.silent = 0

    def flush(self):
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(self.place, text, self.linked))
        self.parts, self.linked = [], 0

    def _drop(self, depth: int):
        for name in reversed(self.open[depth:]):
            self.at[name].pop()
            self.silent -= name in SILENT
            if name not in INLINE:
                self.outer.pop()
        del self.open[depth:], self.places[depth:]

    def _end_implied(self, tag: str):
        if tag in IMPLIED_END:
            ended, around = IMPLIED_END[tag]
            floor = max((self.at[name][-1] for name in around if self.at[name]), default=-1)
            inside = [self.at[name][k] for name in ended if (k := bisect(self.at[name], floor)) < len(self.at[name])]
            if inside:
                self._drop(min(inside))
        if self.outer and self.open[self.outer[-1]] == "p":
            self._drop(self.outer[-1])

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.flush()
            self._end_implied(tag)
        if tag in VOID:
            return
        marks = [tag]
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                marks += [("#" if name == "id" else ".") + v.lower() for v in value.split()]
        above = self.places[-1] if self.places else Place()
        if tag not in INLINE:
            self.outer.append(len(self.open))
        self.at[tag].append(len(self.open))
        self.open.append(tag)
        # Inline tags say nothing about a block's place.
        self.places.append(above if tag in INLINE else above.down(marks))
        self.silent += tag in SILENT

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        if self.at[tag]:
            self._drop(self.at[tag][-1])

    def handle_data(self, data):
        if self.silent:
            return
        if not self.parts or not self.place.marks:
            self.place = self.places[-1] if self.places else Place()
        self.parts.append(data)
        if "a" in self.open[-4:]:
            self.linked += len(data.strip())


def blocks(html: str) -> list[Block]:
    """Leaf blocks with text, in page order; white space is normalised."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


def vectors(page: list[Block]) -> np.ndarray:
    """One row of inputs for each block."""
    out = np.zeros((len(page), INPUT), np.float32)
    for row, block in zip(out, page):
        row[:PATH_SIZE] = np.unpackbits(np.frombuffer(block.place.marks.to_bytes(PATH_SIZE // 8, "little"), np.uint8),
                                        bitorder="little")
        words = block.text.lower().encode("utf-8", "replace").split()
        counts = np.bincount([crc32(w) % WORD_SIZE for w in words], minlength=WORD_SIZE)
        row[PATH_SIZE:-3] = counts / len(words)
        row[-3:] = math.log1p(len(words)) / 5, block.linked / len(block.text), 1
    return out


def training_page(html: str, marked: bool = True) -> tuple[np.ndarray, np.ndarray] | None:
    """Inputs and labels from a page that marks its article; None for other pages.

    Unless ``marked``, the article is taken to be all that lies outside other parts of the page.
    """
    rnd = random.Random(crc32(html.encode("utf-8", "replace")))
    page = blocks(html)
    main = [not b.place.other and (b.place.article is not None or not marked) for b in page]
    if not any(main):
        return None
    start = rnd.randrange(max(1, len(page) - SAMPLE_BLOCKS + 1))
    labelled = list(zip(page, main))[start:start + SAMPLE_BLOCKS]
    words = [w for b, _ in labelled for w in b.text.split()[:50]]
    body = Place().down(("html", "body"))
    inside = next(b.place.article or body for b, m in zip(page, main) if m)
    for part in rnd.sample(OTHER_PARTS, 6):
        around = inside if rnd.random() < 0.4 else body
        text = " ".join(rnd.choices(words, k=rnd.choice((2, 8, 30, 80))))
        new = [(Block(around.down((*part.split(), *rnd.choice(((), ("p",), ("ul", "li"))))), text, 0), False)] * rnd.choice((1, 1, 3))
        at = rnd.randrange(len(labelled) + 1)
        labelled[at:at] = new
    if rnd.random() < 0.4:
        labelled = [(Block(Place(b.place.hidden), b.text, b.linked), m) for b, m in labelled]
    return vectors([b for b, _ in labelled]), np.array([m for _, m in labelled], np.float32)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(x, mask, weights):
    """Hidden states of one LSTM over ``x (time, page, input)``, and what its gradient needs."""
    time, pages, _ = x.shape
    h, c = np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32)
    inputs, states, kept = x @ weights[:INPUT], np.zeros((time, pages, HIDDEN), np.float32), []
    for t in range(time):
        gates = inputs[t] + h @ weights[INPUT:]
        i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
        g = np.tanh(gates[:, 3 * HIDDEN:])
        new = f * c + i * g
        kept.append((h, c, i, f, o, g, np.tanh(new)))
        m = mask[t][:, None]  # padding keeps the state
        h, c = m * o * kept[-1][-1] + (1 - m) * h, m * new + (1 - m) * c
        states[t] = h
    return states, kept


def _slope(x, mask, weights, kept, by_state):
    """Gradient of the weights, given that of the hidden states."""
    out, dh, dc = np.zeros_like(weights), 0, 0
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g, tanh = kept[t]
        m = mask[t][:, None]
        dh = dh + by_state[t]
        inner = m * dc + m * dh * o * (1 - tanh**2)
        gates = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f), m * dh * tanh * o * (1 - o),
                                inner * i * (1 - g**2)], axis=1)
        out[:INPUT] += x[t].T @ gates
        out[INPUT:] += h.T @ gates
        dh, dc = (1 - m) * dh + gates @ weights[INPUT:].T, (1 - m) * dc + inner * f
    return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), INPUT), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for k, page in enumerate(pages):
        x[:len(page), k], mask[:len(page), k] = page, 1
    return x, mask


@dataclass
class BlockLabeller:
    """Weights of the two LSTMs and of the output layer."""

    forward: np.ndarray
    backward: np.ndarray
    out: np.ndarray

    def _run(self, x, mask):
        ahead, back = _read(x, mask, self.forward), _read(x[::-1], mask[::-1], self.backward)
        states = np.concatenate([ahead[0], back[0][::-1], np.ones((*mask.shape, 1), np.float32)], axis=2)
        return _sigmoid(states @ self.out), states, ahead[1], back[1]

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Chance that each block is main text, for some pages of block vectors."""
        done = [np.zeros(0, np.float32)] * len(pages)
        order, at = sorted((k for k, p in enumerate(pages) if len(p)), key=lambda k: len(pages[k])), 0
        while at < len(order):
            stop = at + 1
            while stop < min(len(order), at + _TOGETHER) and len(pages[order[stop]]) * (stop + 1 - at) <= _FLAT:
                stop += 1
            chances = self._run(*_padded([pages[k] for k in order[at:stop]]))[0]
            for place, k in enumerate(order[at:stop]):
                done[k] = chances[:len(pages[k]), place]
            at = stop
        return done

    @classmethod
    def fit(cls, examples: list[tuple[np.ndarray, np.ndarray]], steps: int = STEPS, rate: float = 0.01) -> BlockLabeller:
        """Least cross-entropy, by Adam over small batches; the same examples give the same weights."""
        rnd = np.random.default_rng(11)
        shape = (INPUT + HIDDEN, 4 * HIDDEN)
        weights = [rnd.normal(0, 0.1, shape).astype(np.float32), rnd.normal(0, 0.1, shape).astype(np.float32),
                   rnd.normal(0, 0.1, 2 * HIDDEN + 1).astype(np.float32)]
        means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for step in range(1, steps + 1 if examples else 1):
            chosen = [examples[k] for k in rnd.integers(0, len(examples), 16)]
            x, mask = _padded([e[0] for e in chosen])
            wanted = np.zeros_like(mask)
            for k, (_, labels) in enumerate(chosen):
                wanted[:len(labels), k] = labels
            chances, states, ahead, back = cls(*weights)._run(x, mask)
            error = (chances - wanted) * mask / mask.sum()
            by_state = error[:, :, None] * weights[2][:-1]
            slopes = [_slope(x, mask, weights[0], ahead, by_state[:, :, :HIDDEN]),
                      _slope(x[::-1], mask[::-1], weights[1], back, by_state[::-1, :, HIDDEN:]),
                      np.einsum("tp,tph->h", error, states)]
            for w, s, m, q in zip(weights, slopes, means, squares):
                m += 0.1 * (s - m)
                q += 0.01 * (s * s - q)
                w -= rate * m / (1 - 0.9**step) / (np.sqrt(q / (1 - 0.99**step)) + 1e-8)
        return cls(*weights)


def fit_labeller(pages: DataFrame, sample: int = SAMPLE) -> BlockLabeller:
    """A labeller learnt from at most ``sample`` different ``pages (html)``, those with the least hashes.

    If none of them marks its article, it learns from the same pages what lies outside
    other parts; only pages without any such text leave it untrained.
    """
    hashed = pages.where(F.col("html").isNotNull()).select(F.xxhash64("html").alias("hash"), "html")
    chosen = [r.hash for r in hashed.select("hash").distinct().orderBy("hash").limit(sample).collect()]

    def run(batches: Iterator[pa.RecordBatch], marked: bool) -> Iterator[pa.RecordBatch]:
        seen = set()  # copies of a page count once
        for batch in batches:
            found = []
            for key, html in zip(batch["hash"].to_pylist(), batch["html"].to_pylist()):
                if key not in seen and (example := training_page(html, marked)):
                    found.append((key, *(part.tobytes() for part in example)))
                seen.add(key)
            yield pa.record_batch([pa.array([f[k] for f in found], kind) for k, kind in enumerate(
                (pa.int64(), pa.binary(), pa.binary()))], ["hash", "x", "y"])

    def examples_of(marked: bool) -> list[tuple[bytes, bytes]]:
        rows = hashed.where(F.col("hash").isin(chosen)).mapInArrow(
            lambda batches: run(batches, marked), "hash long, x binary, y binary").dropDuplicates(["hash"]).collect()
        return sorted((r.x, r.y) for r in rows)

    examples = examples_of(marked=True) or examples_of(marked=False)
    return BlockLabeller.fit([(np.frombuffer(x, np.float32).reshape(-1, INPUT), np.frombuffer(y, np.float32))
                              for x, y in examples])


def main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages (page_id, url, html, ...)``.

    ``text`` joins the blocks of main text by line feeds; it is empty for a
    page without any, and for NULL or blank ``html``.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                found = [blocks(html or "") for html in part["html"].to_pylist()]
                chances = labeller.label([vectors(page) for page in found])
                texts = ["\n".join(b.text for b, c in zip(page, own) if c >= 0.5) for page, own in zip(found, chances)]
                yield pa.record_batch([part["page_id"], part["url"], pa.array(texts, pa.string())],
                                      ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return rows.mapInArrow(run, "page_id long, url string, text string")


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages and its length in code points."""
    pages = read_table(spark, folder, "pages", "page_id", "url", "html")
    return main_text(pages, fit_labeller(pages)).select("*", F.length("text").cast("long").alias("n_chars"))

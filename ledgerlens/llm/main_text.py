"""The main text of web pages, by a recurrent network over their blocks.

Each text block becomes a vector of hashed tag-path names, hashed words and a
few measures. Two LSTM layers read the page's blocks, one from the top and one
from the bottom, so every block is judged in the light of the whole page.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlens.llm.page_blocks import PATH, Path, made_up_pages, page_blocks, place

WORDS, HIDDEN = 48, 16
SIZE = PATH + WORDS + 4
TRAINING_PAGES = 800
# Blocks, padding included, that are scored together; a page with more is scored alone.
LOT_BLOCKS = 8192


def block_vectors(blocks: list[tuple[Path, str, int]]) -> np.ndarray:
    """One row per block; whole texts count, however long."""
    rows = np.zeros((len(blocks), SIZE), np.float32)
    for row, (path, text, linked) in zip(rows, blocks):
        row[:PATH] = 0.6 * path.counts
        for name in path.nearest:
            row[place(name, PATH)] += 0.4
        words = text.lower().split()
        np.add.at(row, [PATH + place(w, WORDS) for w in words], 1.0 / math.sqrt(len(words)))
        row[-4:] = math.log1p(len(words)) / 4, linked / len(text), text[-1] in ".!?:", 1.0
    return rows


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(x: np.ndarray, w: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Run one LSTM over (steps, pages, features); returns its outputs and adds what training needs to ``trace``."""
    steps, pages, _ = x.shape
    h, c, out = np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32), []
    for t in range(steps):
        seen = np.concatenate([x[t], h], 1)
        gates = seen @ w
        i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN] + (k == 1)) for k in range(3))
        g = np.tanh(gates[:, 3 * HIDDEN :])
        before, c = c, f * c + i * g
        squashed = np.tanh(c)
        h = o * squashed
        out.append(h)
        if trace is not None:
            trace.append((seen, i, f, o, g, before, squashed))
    return np.stack(out)


def _learn(w: np.ndarray, trace, d_out: np.ndarray) -> np.ndarray:
    """Gradient of the LSTM's weights, given that of its outputs."""
    grad, dh, dc = np.zeros_like(w), 0.0, 0.0
    for t in range(len(trace) - 1, -1, -1):
        seen, i, f, o, g, before, squashed = trace[t]
        dh = dh + d_out[t]
        dc = dc + dh * o * (1 - squashed**2)
        gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], 1)
        grad += seen.T @ gates
        dh, dc = (gates @ w.T)[:, -HIDDEN:], dc * f
    return grad


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(steps, pages, features) from the top and from the bottom, and where each page's blocks lie."""
    steps = max(map(len, pages))
    down, up = (np.zeros((steps, len(pages), SIZE), np.float32) for _ in range(2))
    there = np.zeros((steps, len(pages)), bool)
    for k, page in enumerate(pages):
        down[: len(page), k], up[: len(page), k], there[: len(page), k] = page, page[::-1], True
    return down, up, there


def _turned(values: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Reverse the blocks of each page, leaving the padding at the end."""
    place = there.sum(0)[None, :] - 1 - np.arange(len(values))[:, None]
    return values[np.where(there, place, np.arange(len(values))[:, None]), np.arange(values.shape[1])[None, :]]


def label_blocks(model: list[np.ndarray], pages: list[np.ndarray]) -> list[np.ndarray]:
    """For each page, the probability of every block to be main text."""
    down, up, there = _padded(pages)
    both = np.concatenate([_read(down, model[0]), _turned(_read(up, model[1]), there)], 2)
    odds = _sigmoid(both @ model[2][:-1] + model[2][-1])
    return [odds[: len(page), k] for k, page in enumerate(pages)]


def fit_labeller(pages: list[tuple[str, list[bool]]], epochs: int = 8, lot: int = 32, rate: float = 0.01, seed: int = 1) -> list[np.ndarray]:
    """Weights of both directions and of the output, fitted by Adam on labelled pages."""
    rng = np.random.default_rng(seed)
    rows = [(block_vectors(page_blocks(html)), np.array(kept, np.float32)) for html, kept in pages]
    model = [rng.normal(0, 0.1, (SIZE + HIDDEN, 4 * HIDDEN)).astype(np.float32) for _ in range(2)]
    model.append(np.zeros(2 * HIDDEN + 1, np.float32))
    model[2][:-1] = rng.normal(0, 0.1, 2 * HIDDEN)
    mean, square, step = [np.zeros_like(w) for w in model], [np.zeros_like(w) for w in model], 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), lot):
            some = [rows[k] for k in order[at : at + lot]]
            down, up, there = _padded([x for x, _ in some])
            truth = np.zeros(there.shape, np.float32)
            for k, (_, kept) in enumerate(some):
                truth[: len(kept), k] = kept
            trace_a, trace_b = [], []
            both = np.concatenate([_read(down, model[0], trace_a), _turned(_read(up, model[1], trace_b), there)], 2)
            miss = (_sigmoid(both @ model[2][:-1] + model[2][-1]) - truth) * there / there.sum()
            d_both = miss[:, :, None] * model[2][:-1]
            grads = [
                _learn(model[0], trace_a, d_both[:, :, :HIDDEN]),
                _learn(model[1], trace_b, _turned(d_both[:, :, HIDDEN:], there)),
                np.append((both * miss[:, :, None]).sum((0, 1)), miss.sum()),
            ]
            step += 1
            for w, g, m, v in zip(model, grads, mean, square):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def main_text(model: list[np.ndarray] | None = None):
    """A column function from html to its main text: the blocks judged so, one per line.

    Null, empty and textless pages give an empty text. Without a model, one is
    fitted on TRAINING_PAGES made-up pages.
    """
    model = model or fit_labeller(made_up_pages(TRAINING_PAGES))

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = [""] * len(pages)
        for at in range(0, len(pages), 256):
            blocks = [page_blocks(html) for html in pages.slice(at, 256).to_pylist()]
            # Pages of like length together, so that little is padded.
            order = sorted((k for k in range(len(blocks)) if blocks[k]), key=lambda k: len(blocks[k]))
            while order:
                # The last is the longest.
                some = order[-max(1, min(32, LOT_BLOCKS // len(blocks[order[-1]]))) :]
                del order[-len(some) :]
                for k, odds in zip(some, label_blocks(model, [block_vectors(blocks[k]) for k in some])):
                    texts[at + k] = "\n".join(text for (_, text, _), p in zip(blocks[k], odds) if p >= 0.5)
        return pa.array(texts, pa.string())

    return extract

"""Main text of web pages, chosen block by block by a recurrent labeller.

A bidirectional long short-term memory reads the blocks of a page in order.
Each block is given by the names of its enclosing elements, its words (both as
hashed vectors) and a few measures.  What stands before and after a block thus
decides its label along with the block itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feira.llm.html_blocks import Block, page_blocks
from feira.llm.page_samples import MAIN, sample_pages
from feira.llm.words import ALPHANUMERIC, split_words, with_columns
from feira.sources.tables import table_path

SAMPLE_PAGES = 2_500  # made-up pages that the labeller is fitted on
_NAMES, _WORDS, _SIZE, _UNITS = 2048, 1024, 12, 12
_MEASURES = 6


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class _Blocks:
    """Blocks of many pages as arrays; ``first`` has the place where each page begins."""

    def __init__(self, pages: list[list[Block]]):
        blocks = [x for page in pages for x in page]
        self.first = np.concatenate([[0], np.cumsum([len(x) for x in pages])]).astype(np.int64)
        self.names = np.array([crc32(x.encode()) % _NAMES for b in blocks for x in b.path], dtype=np.int64)
        self.name_of = np.repeat(np.arange(len(blocks)), [len(b.path) for b in blocks])
        words = split_words(pa.array([b.text for b in blocks], pa.string()), ALPHANUMERIC, lower=True)
        self.words = (words.hashes % np.uint64(_WORDS)).astype(np.int64)
        self.word_of = words.text_of
        self.shares = (1 / np.maximum(words.counts, 1))[self.word_of]
        size = np.array([len(b.text) for b in blocks], dtype=float)
        self.measures = np.stack([
            np.log1p(size) / 5, np.log1p(words.counts) / 4, np.array([b.linked for b in blocks], dtype=float),
            np.array([b.text[-1] in ".!?\"”" for b in blocks], dtype=float), size > 200, np.ones(len(blocks))],
            axis=1) if blocks else np.zeros((0, _MEASURES))


def _bags(table: np.ndarray, items: np.ndarray, owner: np.ndarray, weight: np.ndarray | float, n: int) -> np.ndarray:
    """Weighted sum of the vectors of each block's items."""
    rows = table[items] * (weight[:, None] if isinstance(weight, np.ndarray) else weight)
    sums = np.concatenate([np.zeros((1, table.shape[1])), np.cumsum(rows, axis=0)])
    ends = np.searchsorted(owner, np.arange(n + 1))
    return sums[ends[1:]] - sums[ends[:-1]]


class BlockLabeller:
    """The labeller's weights, its predictions and its gradient."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None):
        draw = np.random.Generator(np.random.PCG64(3))
        width = 2 * _SIZE + _MEASURES
        sizes = {"names": (_NAMES, _SIZE), "words": (_WORDS, _SIZE), "out": (2 * _UNITS + width, 1)}
        for way in ("down", "up"):
            sizes |= {f"{way}_in": (width, 4 * _UNITS), f"{way}_state": (_UNITS, 4 * _UNITS)}
        self.w = weights or {k: draw.normal(size=x) * 0.15 for k, x in sizes.items()}

    @staticmethod
    def _places(first: np.ndarray, way: str) -> list[np.ndarray]:
        """Blocks that are read at each step: the next one of every page that has one."""
        size = np.diff(first)
        order = np.argsort(-size, kind="stable")
        size, begins, ends = size[order], first[:-1][order], first[1:][order]
        running = len(size) - np.searchsorted(size[::-1], np.arange(size[0] if len(size) else 0), side="right")
        return [begins[:n] + t if way == "down" else ends[:n] - 1 - t for t, n in enumerate(running)]

    def _read(self, x: np.ndarray, first: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        given = x @ self.w[f"{way}_in"]
        out, trail = np.zeros((len(x), _UNITS)), []
        state = cell = np.zeros((len(first) - 1, _UNITS))
        for at in self._places(first, way):
            before, old = state[:len(at)], cell[:len(at)]
            z = given[at] + before @ self.w[f"{way}_state"]
            gates, new = _sigmoid(z[:, :3 * _UNITS]), np.tanh(z[:, 3 * _UNITS:])
            take, keep, show = np.split(gates, 3, axis=1)
            cell = keep * old + take * new
            seen = np.tanh(cell)
            state = show * seen
            out[at] = state
            trail.append((at, before, old, gates, new, seen))
        return out, trail

    def _features(self, blocks: _Blocks) -> np.ndarray:
        n = len(blocks.measures)
        return np.concatenate([_bags(self.w["names"], blocks.names, blocks.name_of, 0.5, n),
                               _bags(self.w["words"], blocks.words, blocks.word_of, blocks.shares, n),
                               blocks.measures], axis=1)

    def chances(self, blocks: _Blocks) -> np.ndarray:
        """Probability of each block to belong to the main text."""
        x = self._features(blocks)
        sides = [self._read(x, blocks.first, way)[0] for way in ("down", "up")]
        return _sigmoid(np.concatenate([*sides, x], axis=1) @ self.w["out"])[:, 0]

    def slopes(self, blocks: _Blocks, main: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy."""
        x = self._features(blocks)
        read = {way: self._read(x, blocks.first, way) for way in ("down", "up")}
        all_ = np.concatenate([read["down"][0], read["up"][0], x], axis=1)
        error = (_sigmoid(all_ @ self.w["out"])[:, 0] - main)[:, None] / len(main)
        out = {"out": all_.T @ error}
        pull = error @ self.w["out"].T
        dx = pull[:, 2 * _UNITS:].copy()
        for k, (way, (_, trail)) in enumerate(read.items()):
            own = pull[:, k * _UNITS:(k + 1) * _UNITS]
            dz_all = np.zeros((len(x), 4 * _UNITS))
            d_state_w = np.zeros_like(self.w[f"{way}_state"])
            d_state = d_cell = np.zeros((0, _UNITS))
            for at, before, old, gates, new, seen in reversed(trail):
                grown = np.zeros((2, len(at), _UNITS))
                grown[0, :len(d_state)], grown[1, :len(d_cell)] = d_state, d_cell
                take, keep, show = np.split(gates, 3, axis=1)
                dh = own[at] + grown[0]
                dc = grown[1] + dh * show * (1 - seen * seen)
                dz = np.concatenate([np.concatenate([dc * new, dc * old, dh * seen], axis=1) * gates * (1 - gates),
                                     dc * take * (1 - new * new)], axis=1)
                dz_all[at] = dz
                d_state_w += before.T @ dz
                d_state, d_cell = dz @ self.w[f"{way}_state"].T, dc * keep
            out |= {f"{way}_in": x.T @ dz_all, f"{way}_state": d_state_w}
            dx += dz_all @ self.w[f"{way}_in"].T
        out["names"], out["words"] = np.zeros_like(self.w["names"]), np.zeros_like(self.w["words"])
        np.add.at(out["names"], blocks.names, 0.5 * dx[blocks.name_of, :_SIZE])
        np.add.at(out["words"], blocks.words, blocks.shares[:, None] * dx[blocks.word_of, _SIZE:2 * _SIZE])
        return out

    def fit(self, pages: list[list[Block]], passes: int = 4, batch: int = 50, rate: float = 0.01) -> None:
        """Fit on pages whose main blocks start with the mark of main text."""
        sets = []
        for k in range(0, len(pages), batch):
            part = pages[k:k + batch]
            main = np.array([b.text.startswith(MAIN) for page in part for b in page], dtype=float)
            sets.append((_Blocks([[Block(b.text.replace(MAIN, "") or "-", b.path, b.linked) for b in page]
                                  for page in part]), main))
        mean = {k: np.zeros_like(x) for k, x in self.w.items()}
        spread = {k: np.zeros_like(x) for k, x in self.w.items()}
        n, total = 0, passes * len(sets)
        for _ in range(passes):
            for blocks, main in sets:
                n += 1
                for k, slope in self.slopes(blocks, main).items():
                    mean[k] += 0.1 * (slope - mean[k])
                    spread[k] += 0.01 * (slope * slope - spread[k])
                    self.w[k] -= rate * (1 - n / (total + 1)) * (mean[k] / (1 - 0.9**n)) / (
                        np.sqrt(spread[k] / (1 - 0.99**n)) + 1e-8)


def fit_labeller(spark: SparkSession, pages: int = SAMPLE_PAGES) -> BlockLabeller:
    """A labeller fitted, in one task, on made-up pages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            model = BlockLabeller()
            model.fit([page_blocks(x) for x in sample_pages(pages)])
            yield pa.RecordBatch.from_pydict({
                "name": list(model.w), "values": [x.astype(np.float64).tobytes() for x in model.w.values()]})

    sizes = BlockLabeller().w
    fitted = spark.range(1, numPartitions=1).mapInArrow(run, "name string, values binary").collect()
    return BlockLabeller({x.name: np.frombuffer(x["values"]).reshape(sizes[x.name].shape) for x in fitted})


def extract_main_text(pages: DataFrame, labeller: BlockLabeller, *, html: str = "html",
                      text: str = "text") -> DataFrame:
    """Pages with their main text, one line for each block.

    A null or empty page, or one without main text, gives an empty text.  A
    column that already bears the name of the new one is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def compute(batch: pa.RecordBatch) -> list:
        read = [page_blocks(x or "") for x in batch.column(html).to_pylist()]
        blocks = _Blocks(read)
        main = (shared.value.chances(blocks) >= 0.5).tolist()
        return [["\n".join(b.text for b, use in zip(page, main[a:], strict=False) if use)
                 for page, a in zip(read, blocks.first.tolist(), strict=False)]]

    return with_columns(pages, html, [T.StructField(text, T.StringType())], compute)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(table_path(source_dir, "pages")).select("page_id", "url", "html")
    return extract_main_text(pages, fit_labeller(spark)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

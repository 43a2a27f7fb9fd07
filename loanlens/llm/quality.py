"""Quality rules: fixed limits on document statistics, then gradient-boosted trees.

The statistics come from one pass over each text. The trees are fitted on all labelled documents,
whose features stay on the executors: each level of a tree is split by histograms that are summed
over them. Monotonic constraints hold for features whose direction is known (more symbols or
repetition never makes a document better). The trees are flattened into node arrays so that a
whole batch walks down each tree in a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.blocks import Block, Blocks
from loanlens.sources.tables import read_table

WHITE_SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REJECT_ABOVE = 0.5
# Values are counted in cells, 256 to each power of two from 2**-20 to 2**20; the first cell takes all below.
CELL_SHIFT, CELLS = 44, 40 * 256
FIRST_CELL = int(np.float64(2.0 ** -20).view(np.int64)) >> CELL_SHIFT
# Gradients are summed as whole numbers of this part, so that no order of the rows changes a tree.
GRADIENT_PARTS = 1 << 20

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Features of the trees and the direction in which each may change the risk of low quality
# (1: never lowers it, 0: free).
FEATURES = {"symbol_share": 1, "repeat_share": 1, "dup_line_share": 1, "upper_share": 1, "digit_share": 0,
            "mean_word": 0, "end_marks": 0, "log_words": 0}
STATISTICS_SCHEMA = (", ".join(f"{c} long" for c in STATISTICS) + ", "
                     + ", ".join(f"{c} double" for c in FEATURES))


def _repeat_words(words: list[bytes]) -> int:
    """Words inside windows of three words that occur at least twice."""
    if len(words) < 4:
        return 0
    ids: dict[bytes, int] = {}
    at = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    pair = np.unique(at[:-1] * len(ids) + at[1:], return_inverse=True)[1]
    window = pair[:-1] * len(ids) + at[2:]
    _, which, count = np.unique(window, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= count[which] > 1
    return int(covered.sum())


def text_statistics(text: str | None) -> tuple:
    """The statistics and features of one text, in the order of the schema; null is empty."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n_words, size = len(words), max(1, len(raw))
    blank = len(raw) - len(raw.translate(None, WHITE_SPACE))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
    repeated, repeats = len(lines) - len(set(lines)), _repeat_words(words)
    share = 1 / max(1, n_words)
    upper = size - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")) if raw else 0
    digits = size - len(raw.translate(None, b"0123456789")) if raw else 0
    marks = sum(raw.count(c) for c in (b".", b"!", b"?"))
    return (n_words, len(text) - blank, symbols, repeated, repeats,
            symbols * share, repeats * share, repeated / max(1, len(lines)), upper / size, digits / size,
            (len(text) - blank) * share, marks * share, float(np.log1p(n_words)))


@dataclass(frozen=True)
class Trees:
    """Boosted trees as arrays over nodes: a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def risk(self, features: np.ndarray) -> np.ndarray:
        """Probability of low quality for each row."""
        row = np.arange(len(features))[:, None]
        node = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            low = features[row, self.feature[node]] <= self.limit[node]
            node = np.where(low, self.left[node], self.right[node])
        return 1 / (1 + np.exp(-(self.base + self.value[node].sum(axis=1))))


def _cell_counts(block: np.ndarray) -> np.ndarray:
    """Rows in each cell of each column."""
    cells = np.clip((np.ascontiguousarray(block).view(np.int64) >> CELL_SHIFT) - FIRST_CELL + 1, 0, CELLS)
    return np.stack([np.bincount(column, minlength=CELLS + 1) for column in cells.T])


def _cell_end(cell: np.ndarray) -> np.ndarray:
    """The largest value in a cell."""
    return (((cell + FIRST_CELL) << CELL_SHIFT) - 1).view(np.float64)


def _bin(block: np.ndarray, edges: list[np.ndarray], base: float) -> np.ndarray:
    """Replace features by their bins, and add a column for the score so far."""
    binned = [np.searchsorted(edge, column, side="left") for edge, column in zip(edges, block.T)]
    return np.column_stack([*binned, block[:, -1], np.full(len(block), base)])


def _leaves(binned: np.ndarray, tree: list[list], depth: int) -> np.ndarray:
    """The node of ``tree`` that each row reaches."""
    feature, cut, left, right = np.array([node[:4] for node in tree], np.int64).T
    row, at = np.arange(len(binned)), np.zeros(len(binned), np.int64)
    for _ in range(depth):
        at = np.where(binned[row, feature[at]] <= cut[at], left[at], right[at])
    return at


def _add_tree(block: np.ndarray, tree: list[list], depth: int) -> np.ndarray:
    values = np.array([node[4] for node in tree])
    return np.column_stack([block[:, :-1], block[:, -1] + values[_leaves(block, tree, depth)]])


def _node_sums(block: np.ndarray, tree: list[list], nodes: list[int], depth: int, bins: int) -> np.ndarray:
    """Gradient, weight and rows by node, feature and bin."""
    place = np.full(len(tree), -1)
    place[nodes] = np.arange(len(nodes))
    place = place[_leaves(block, tree, depth)]
    block, place = block[place >= 0], place[place >= 0]
    chance = 1 / (1 + np.exp(-block[:, -1]))
    parts = [np.rint(GRADIENT_PARTS * x) for x in (block[:, -2] - chance, chance * (1 - chance))] + [np.ones(len(block))]
    return np.stack([np.stack([np.bincount(place * bins + column, part, len(nodes) * bins).reshape(-1, bins) for part in parts], axis=-1)
                     for column in block[:, :-2].astype(np.int64).T], axis=1)


def fit_trees(features: np.ndarray, bad: np.ndarray, directions: list[int], **settings) -> Trees:
    """``boost`` over arrays in memory."""
    return boost(Block(np.column_stack([features, bad])), directions, **settings)


def boost(rows: Block | Blocks, directions: list[int], trees: int = 40, depth: int = 3,
          rate: float = 0.3, bins: int = 64, min_rows: int = 10, ridge: float = 1.0) -> Trees:
    """Fit logistic boosting with histogram splits. Without both classes it predicts the base rate.

    ``rows`` holds features, which are never negative, and 1 for bad rows or else 0.
    """
    counts = rows.total(_cell_counts)
    n, n_bad = int(counts[-1].sum()), int(counts[-1, 1:].sum())
    share = (n_bad + 0.5) / (n + 1) if n else 0.0005
    base = float(np.log(share / (1 - share)))
    nodes: list[list] = []
    roots: list[int] = []
    if 0 < n_bad < n:
        wanted = np.linspace(0, n, bins + 1)[1:-1]
        edges = [_cell_end(np.unique(np.searchsorted(count.cumsum(), wanted))) for count in counts[:-1]]
        rows.change(partial(_bin, edges=edges, base=base))
        for _ in range(trees):
            tree = _grow(rows, edges, directions, depth, rate, bins, min_rows, ridge)
            rows.change(partial(_add_tree, tree=tree, depth=depth))
            first = len(nodes)
            roots.append(first)
            nodes += [[f, edges[f][cut] if left != right else np.inf, first + left, first + right, value]
                      for f, cut, left, right, value in tree]
    rows.release()
    if not roots:
        nodes.append([0, np.inf, 0, 0, 0.0])
        roots.append(0)
    feature, limit, left, right, value = (np.array(x) for x in zip(*nodes))
    return Trees(np.array(roots), feature, limit, left, right, value, depth, base)


def _grow(rows: Block | Blocks, edges: list[np.ndarray], directions: list[int], depth: int, rate: float, bins: int,
          min_rows: int, ridge: float) -> list[list]:
    """One tree, level by level: feature, last bin to the left, left and right node, and value of each node.

    A node's leaf values stay inside its span.
    """
    tree: list[list] = [[0, bins, 0, 0, 0.0]]
    spans = {0: (-np.inf, np.inf)}
    for _ in range(depth):
        if not spans:
            break
        sums = rows.total(partial(_node_sums, tree=tree, nodes=list(spans), depth=depth, bins=bins))
        sums = sums / [GRADIENT_PARTS, GRADIENT_PARTS, 1]
        below = {}
        for (node, (low, high)), by_feature in zip(spans.items(), sums):
            total, mass, size = by_feature[0].sum(axis=0)
            best = None
            for f, edge in enumerate(edges):
                g, h, c = by_feature[f].cumsum(axis=0)[:len(edge)].T
                a, b = g / (h + ridge), (total - g) / (mass - h + ridge)
                gain = g * a + (total - g) * b - total ** 2 / (mass + ridge)
                gain = np.where((c >= min_rows) & (size - c >= min_rows) & ((b - a) * directions[f] >= 0), gain, 0)
                k = int(gain.argmax())
                if gain[k] > 1e-6 and (best is None or gain[k] > best[0]):
                    best = gain[k], f, k, np.clip(a[k], low, high), np.clip(b[k], low, high)
            if best is None:
                tree[node][4] = rate * float(np.clip(total / (mass + ridge), low, high))
                continue
            _, f, k, a, b = best
            middle = (a + b) / 2  # keeps all leaves of one side on its side of the other
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
            tree[node] = [f, k, len(tree), len(tree) + 1, 0.0]
            for value, span in zip((a, b), bounds[directions[f]]):
                below[len(tree)] = span
                tree.append([0, bins, len(tree), len(tree), rate * float(value)])
        spans = below
    return tree


def assess(trees: Trees, text: Column) -> Column:
    """Statistics, risk and verdict (base_failed, kept) of a text column, as one struct."""
    names = [*STATISTICS, *FEATURES]

    @F.pandas_udf(f"{STATISTICS_SCHEMA}, risk double, base_failed boolean, kept boolean")
    def rules(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            out = pd.DataFrame(list(map(text_statistics, batch)), columns=names)
            out["risk"] = trees.risk(out[list(FEATURES)].to_numpy(float)) if len(out) else 0.0
            out["base_failed"] = ((out.n_words < MIN_WORDS)
                                  | (100 * out.n_repeat_words > MAX_REPEAT_PERCENT * out.n_words))
            out["kept"] = ~out.base_failed & (out.risk <= REJECT_ABOVE)
            yield out

    return rules(text)


def learn(docs: DataFrame, labels: DataFrame) -> Trees:
    """Fit the trees on all documents with a quality label.

    Null labels are ignored; without labels every document gets the same, low risk. Labels join the
    features, so that no text is shuffled.
    """
    labels = labels.where("quality in (0, 1)").select("doc_id", (1.0 - F.col("quality")).alias("bad"))
    unfitted = fit_trees(np.empty((0, len(FEATURES))), np.empty(0), list(FEATURES.values()))
    known = docs.select("doc_id", assess(unfitted, F.col("text")).alias("a")).join(labels, "doc_id")
    return boost(Blocks(known.select(*[f"a.{c}" for c in FEATURES], "bad")), list(FEATURES.values()))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the fixed limits and the trees, with all their columns.

    Null and empty texts have too few words and go; repeated rows are judged alike.
    """
    return docs.where(assess(learn(docs, labels), F.col("text"))["kept"])


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = read_table(spark, root, "documents")
    verdict = assess(learn(docs, read_table(spark, root, "labels")), F.col("text"))
    return (docs.select("doc_id", verdict.alias("a"))
            .select("doc_id", *[f"a.{c}" for c in STATISTICS], "a.base_failed", "a.kept", "a.risk"))

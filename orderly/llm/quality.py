"""Document quality from the quality of lines.

A linear-chain conditional random field labels every line good or bad, from
the line's own shape and that of its neighbours. Forward-backward marginals,
weighted by line length, give a document's share of good text, and a logistic
curve turns it into a score.

Only documents carry labels. A good document counts as one with good lines
only, a bad one as any other; training maximizes the probability that the
chain gives to these two events.

The model is fitted on a bounded sample (``SAMPLE_DOCUMENTS`` labelled
documents of at most ``SAMPLE_LINES`` lines each). Every document's whole
text is scored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.llm.idfilter import possible_rows
from orderly.llm.tables import read_table
from orderly.llm.textbytes import _IS_WORD, _power_tables, chunks, mix64

SAMPLE_DOCUMENTS = 4000
SAMPLE_LINES = 1000
FOLDS, HELD_OUT_FOLD = 3, 1
SHAPES = 10
STEPS = 150


def _flags(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


_UPPER = _flags(bytes(range(65, 91)))
_LOWER = _flags(bytes(range(97, 123)))
_DIGIT = _flags(bytes(range(48, 58)))
_STOP = _flags(b".,;:?'\"-()")
_BAR = _flags(b"|<>{}[]\\/_=~^`")
_SHOUT = _flags(b"!")
_MARK = _flags(b"#$%&*+@")


def line_shapes(texts: Sequence[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text, the shapes of its lines that have words (a row each) and
    their lengths in bytes."""
    out = []
    for part in chunks(texts):
        data = np.frombuffer(b"\n".join(part) + b"\n", dtype=np.uint8)
        text_ends = np.cumsum([len(p) + 1 for p in part])
        ends = np.flatnonzero(data == 10) + 1
        starts = np.concatenate(([0], ends[:-1]))

        def per_line(flags: np.ndarray) -> np.ndarray:
            return np.add.reduceat(flags[data], starts, dtype=np.float64)

        word = _IS_WORD[data]
        first = np.flatnonzero(word & ~np.concatenate(([False], word[:-1])))
        last = np.flatnonzero(word & ~np.concatenate((word[1:], [False]))) + 1
        up, down = _power_tables(len(data) + 1)
        prefix = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=prefix[1:])
        words = mix64((prefix[last] - prefix[first]) * down[first])
        repeated = np.zeros(len(words), dtype=bool)
        for back in (1, 2, 3):
            repeated[back:] |= words[back:] == words[:-back]
        line_of_word = np.searchsorted(ends, first, side="right")
        n_words = np.bincount(line_of_word, minlength=len(ends)).astype(float)
        n_repeated = np.bincount(line_of_word, weights=repeated, minlength=len(ends))

        letters = per_line(_UPPER) + per_line(_LOWER)
        length = np.add.reduceat(word, starts, dtype=np.float64)
        size, count = np.maximum(length, 1), np.maximum(n_words, 1)
        shapes = np.stack([
            np.ones(len(ends)),
            per_line(_UPPER) / np.maximum(letters, 1),
            per_line(_DIGIT) / size,
            per_line(_STOP) / count,
            per_line(_BAR) / count,
            per_line(_SHOUT) / count,
            per_line(_MARK) / count,
            n_repeated / count,
            np.minimum(size / count, 40) / 10,
            np.log1p(n_words) / 5,
        ], axis=1)
        text_of_line = np.searchsorted(text_ends, ends)
        full = n_words > 0
        bounds = np.searchsorted(text_of_line[full], np.arange(len(part) + 1))
        shapes, length = shapes[full], length[full]
        out += [(shapes[a:b], length[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return out


def with_neighbours(shapes: np.ndarray) -> np.ndarray:
    """A line's shape beside those of the lines before and after it."""
    before, after = np.zeros_like(shapes), np.zeros_like(shapes)
    before[1:], after[:-1] = shapes[:-1], shapes[1:]
    return np.hstack([shapes, before, after])


@dataclass(frozen=True)
class LineModel:
    """Weights of a line's features for being good, log-weights of staying
    bad or good from line to line, and the curve from share to score."""

    weights: np.ndarray
    stay: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0


def marginals(model: LineModel, texts: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For texts given by line features: the probability that each line is
    good, the log-probability that all lines are, and the expected number of
    (bad, bad) and (good, good) neighbours. All texts advance together, one
    line per step."""
    sizes = np.array([len(t) for t in texts])
    order = np.argsort(-sizes, kind="stable")
    longest = int(sizes.max(initial=0))
    # Lines are laid out step by step: line ``step`` of the n longest texts
    # that have one starts at ``begin[step]``, so no short text is padded.
    live = np.searchsorted(-sizes[order], -np.arange(longest), side="left")
    begin = np.concatenate(([0], np.cumsum(live))).astype(int)
    scores = np.empty(begin[-1])
    for row, i in enumerate(order):
        scores[begin[: sizes[i]] + row] = np.clip(texts[i] @ model.weights, -30, 30)
    # State 0 is bad with potential 1, state 1 good with potential exp(score).
    gain = np.exp(scores)
    move = np.array([[np.exp(model.stay[0]), 1.0], [1.0, np.exp(model.stay[1])]])
    forward = np.empty((begin[-1], 2))
    norm = np.empty(begin[-1])
    log_all = np.maximum(sizes[order] - 1, 0) * model.stay[1]
    now = np.ones((len(texts), 2))
    for step in range(longest):
        n, at = live[step], slice(begin[step], begin[step + 1])
        now = now[:n] @ move if step else now[:n].copy()
        now[:, 1] *= gain[at]
        norm[at] = now.sum(axis=1)
        now /= norm[at, None]
        forward[at] = now
        log_all[:n] += scores[at] - np.log(norm[at])
    good = np.empty(begin[-1])
    backward = np.ones((len(texts), 2))
    stays = np.zeros((len(texts), 2))
    for step in range(longest - 1, -1, -1):
        n, at = live[step], slice(begin[step], begin[step + 1])
        both = forward[at] * backward[:n]
        good[at] = both[:, 1] / both.sum(axis=1)
        if step:
            seen = backward[:n] / norm[at, None]
            seen[:, 1] *= gain[at]
            before = forward[begin[step - 1] : begin[step - 1] + n]
            stays[:n] += before * np.diag(move) * seen
            backward[:n] = seen @ move
    back = np.empty(len(texts), dtype=int)
    back[order] = np.arange(len(texts))
    return [good[begin[:n] + back[i]] for i, n in enumerate(sizes)], log_all[back], stays[back]


def good_share(good: np.ndarray, lengths: np.ndarray) -> float:
    """Length-weighted share of good text, 0 without any line."""
    return float(good @ lengths / lengths.sum()) if len(lengths) else 0.0


def _odds(shares: np.ndarray) -> np.ndarray:
    shares = np.clip(shares, 1e-4, 1 - 1e-4)
    return np.log(shares / (1 - shares))


def fit(shapes: list[np.ndarray], lengths: list[np.ndarray], labels: np.ndarray, steps: int = STEPS) -> LineModel:
    """Fit the field and the final curve by gradient ascent (Adam)."""
    kept = [i for i, s in enumerate(shapes) if len(s)]
    labels = np.asarray(labels, dtype=float)[kept]
    lengths = [lengths[i] for i in kept]
    if len(set(labels.tolist())) < 2:
        # Nothing to tell apart: every score is the share of the one label.
        return LineModel(np.zeros(3 * SHAPES), np.zeros(2), 0.0, 3.0 if labels.sum() else -3.0 * len(labels[:1]))
    features = [with_neighbours(shapes[i]) for i in kept]
    stacked = np.vstack(features)
    bounds = np.cumsum([0] + [len(f) for f in features])
    all_good = np.add.reduceat(stacked, bounds[:-1])
    theta = np.zeros(stacked.shape[1] + 2)
    theta[0] = 2.0
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        model = LineModel(theta[:-2], theta[-2:])
        good, log_all, stays = marginals(model, features)
        chance = np.exp(np.minimum(log_all, -1e-6))
        pull = np.where(labels == 1, 1.0, -chance / (1 - chance))
        expected = np.add.reduceat(stacked * np.concatenate(good)[:, None], bounds[:-1])
        gradient = np.concatenate([
            pull @ (all_good - expected),
            [pull @ -stays[:, 0], pull @ (np.diff(bounds) - 1 - stays[:, 1])],
        ]) / len(features) - 1e-3 * theta
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        theta = theta + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    model = LineModel(theta[:-2], theta[-2:])
    good, _, _ = marginals(model, features)
    x = _odds(np.array([good_share(g, n) for g, n in zip(good, lengths)]))
    design = np.stack([x, np.ones_like(x)], axis=1)
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        slope = design.T @ (labels - p) - 0.1 * curve
        curvature = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        curve = curve + np.clip(np.linalg.solve(curvature, slope), -2, 2)
    return LineModel(model.weights, model.stay, float(curve[0]), float(curve[1]))


def score_texts(model: LineModel, texts: Sequence[str | None], at_a_time: int = 256) -> np.ndarray:
    """Quality (0 to 1) of whole texts; those without words get the score of
    a text without any good line."""
    shares = []
    found = line_shapes(texts)
    for start in range(0, len(found), at_a_time):
        part = found[start : start + at_a_time]
        good, _, _ = marginals(model, [with_neighbours(shapes) for shapes, _ in part])
        shares += [good_share(g, lengths) for g, (_, lengths) in zip(good, part)]
    curve = model.slope * _odds(np.array(shares, dtype=float)) + model.intercept
    return 1 / (1 + np.exp(-np.clip(curve, -30, 30)))


def fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LineModel:
    """Fit the model on labelled documents outside the held-out fold."""
    chosen = (
        labels.where(F.col("quality").isNotNull() & (fold(F.col("doc_id")) != HELD_OUT_FOLD))
        .select(F.col("doc_id").alias("_id"), F.col("quality").alias("_quality"))
        .orderBy(F.xxhash64("_id"), "_id").limit(sample)
    )

    @F.pandas_udf("binary")
    def shapes_of(texts: pd.Series) -> pd.Series:
        found = line_shapes(texts)
        return pd.Series([
            np.hstack([s, n[:, None]]).astype(np.float32).tobytes() if len(s) <= SAMPLE_LINES else None
            for s, n in found
        ], dtype=object)

    rows = (
        possible_rows(docs.select("doc_id", "text"), "doc_id", chosen.select("_id"))
        .join(chosen, F.col("doc_id") == F.col("_id"))
        .select("_id", "_quality", shapes_of("text").alias("lines"))
        .where(F.col("lines").isNotNull()).collect()
    )
    rows.sort(key=lambda r: r["_id"])
    lines = [np.frombuffer(r["lines"], dtype=np.float32).reshape(-1, SHAPES + 1).astype(float) for r in rows]
    return fit([m[:, :-1] for m in lines], [m[:, -1] for m in lines], np.array([r["_quality"] for r in rows]))


def quality_score(model: LineModel, text: Column) -> Column:
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(model, texts))

    return score(text)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score 0.5 or more; without labels, all of them."""
    return docs.where(quality_score(train(docs, labels), F.col("text")) >= 0.5)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, with the fold the model never saw."""
    docs = read_table(spark, source_dir, "documents")
    model = train(docs, read_table(spark, source_dir, "labels"))
    return docs.select(
        "doc_id", (fold(F.col("doc_id")) == HELD_OUT_FOLD).alias("held_out"),
        quality_score(model, F.col("text")).alias("score"),
    ).withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))

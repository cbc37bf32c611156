"""Quality filter that labels every line of a text as content or boilerplate.

A linear-chain conditional random field scores each line by its features and each pair of
neighbouring lines by their labels; Viterbi decoding finds the best labelling of the text. A
document is kept when enough of its words lie in content lines, unless it is very short or
consists mostly of repeated word runs.

The field is fitted on lines of a bounded sample of documents labelled good or poor. Since a
document has one label, runs of lines from good and poor documents are spliced, so that the
field also sees where content and boilerplate meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.samples import labelled_texts

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
SAMPLE_PER_CLASS = 1500
SAMPLE_LINES = 30

_BLANKS = b" \t\n\r\v\f"
_SYMBOLS = b"#*$%&|<>"
_UPPER, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
_CHECKED = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()),
                      ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
                      ("n_repeat_words", pa.int64()), ("content_share", pa.float64())])


def _count(data: bytes, wanted: bytes) -> int:
    return len(data) - len(data.translate(None, wanted))


def line_features(line: bytes, words: list[bytes], repeated: bool) -> list[float]:
    """Features between 0 and 1 of one line with words."""
    size, n = len(line), len(words)
    return [1.0, min(_count(line, _SYMBOLS) / n, 1.0), min(_count(line, b"!?") / n, 1.0),
            _count(line, _UPPER) / size, _count(line, _DIGITS) / size,
            1 - len(set(words)) / n, min(n, 50) / 50, min(size / n, 20) / 20,
            float(line.rstrip()[-1:] in b".:;!?\"')"), float(repeated)]


N_FEATURES = 10


def lines_of(text: str | None) -> tuple[np.ndarray, list[int], int]:
    """Features and word counts of the lines that have words, and how many of these lines
    equal an earlier one."""
    seen: set[bytes] = set()
    rows, counts = [], []
    for line in (text or "").encode().split(b"\n"):
        if words := line.split():
            rows.append(line_features(line, words, line in seen))
            counts.append(len(words))
            seen.add(line)
    return np.array(rows).reshape(-1, N_FEATURES), counts, len(counts) - len(seen)


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of three words that occur at least twice."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    first: dict[tuple, int] = {}
    covered = bytearray(len(words))
    for i, run in enumerate(runs):
        if (j := first.setdefault(run, i)) != i:
            covered[i:i + 3] = covered[j:j + 3] = b"\1\1\1"
    return sum(covered)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class LineField:
    """Linear-chain conditional random field with the labels 0 (boilerplate) and 1 (content)."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, steps: int = 300, rate: float = 0.5,
            decay: float = 1e-3) -> LineField:
        """Fit on sequences of equal length: ``x`` (sequences, lines, features), ``y`` labels.
        Gradient ascent on the log-likelihood with steps scaled by past gradients."""
        field = cls(np.zeros((x.shape[2], 2)), np.zeros((2, 2)))
        n, length = y.shape
        truth = np.eye(2)[y]
        seen_moves = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
        squares = [np.full_like(field.weights, 1e-8), np.full_like(field.moves, 1e-8)]
        for _ in range(steps):
            score = x @ field.weights
            ahead, back = np.zeros_like(score), np.zeros_like(score)
            ahead[:, 0] = score[:, 0]
            for t in range(1, length):
                ahead[:, t] = score[:, t] + _log_sum(ahead[:, t - 1, :, None] + field.moves, 1)
            for t in range(length - 2, -1, -1):
                back[:, t] = _log_sum(field.moves + (score + back)[:, t + 1, None, :], 2)
            total = _log_sum(ahead[:, -1], 1)[:, None, None]
            each = np.exp(ahead + back - total)
            pair = np.exp(ahead[:, :-1, :, None] + field.moves
                          + (score + back)[:, 1:, None, :] - total[..., None])
            slopes = (np.einsum("ntf,nty->fy", x, truth - each) / n - decay * field.weights,
                      (seen_moves - pair.sum(axis=(0, 1))) / n - decay * field.moves)
            for value, slope, square in zip((field.weights, field.moves), slopes, squares):
                square += slope ** 2
                value += rate * slope / np.sqrt(square)
        return field

    def decode(self, features: np.ndarray) -> list[int]:
        """The best labels of one text's lines (Viterbi)."""
        if not len(features):
            return []
        (aa, ab), (ba, bb) = self.moves.tolist()
        score = (features @ self.weights).tolist()
        a, b = score[0]
        steps = []
        for sa, sb in score[1:]:
            from_a, from_b = b + ba <= a + aa, b + bb <= a + ab
            steps.append((0 if from_a else 1, 0 if from_b else 1))
            a, b = (sa + (a + aa if from_a else b + ba), sb + (a + ab if from_b else b + bb))
        labels = [int(b >= a)]
        for step in reversed(steps):
            labels.append(step[labels[-1]])
        return labels[::-1]


ALL_CONTENT = LineField(np.tile([0.0, 1.0], (N_FEATURES, 1)), np.zeros((2, 2)))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _sample_features(texts: pa.Array) -> pa.Array:
    """Features of up to SAMPLE_LINES lines of each text, evenly spread over it."""
    out = []
    for text in texts:
        rows = lines_of(text.as_py())[0]
        picked = np.unique(np.linspace(0, len(rows) - 1, min(len(rows), SAMPLE_LINES)).astype(int))
        out.append(rows[picked].ravel())
    return pa.array(out, pa.list_(pa.float64()))


def spliced(good: np.ndarray, poor: np.ndarray, sequences: int = 2000, length: int = 12,
            run: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of whole runs of lines, each run from good or poor documents at random."""
    rng = np.random.default_rng(0)
    kind = np.repeat(rng.integers(0, 2, (sequences, length // run)), run, axis=1)
    starts = rng.random((sequences, length // run))
    place = np.tile(np.arange(run), length // run)
    rows = [(np.repeat((starts * max(len(p) - run, 1)).astype(int), run, axis=1) + place) % len(p)
            for p in (poor, good)]
    return np.where(kind[..., None] == 1, good[rows[1]], poor[rows[0]]), kind


def fit_field(docs: DataFrame, labels: DataFrame, label: str = "quality",
              per_class: int = SAMPLE_PER_CLASS) -> LineField:
    """Fit on at most about ``per_class`` documents of each label (1 good, 0 poor). Where one
    of the labels does not occur, every line counts as content."""
    sample = labelled_texts(docs, labels, label, per_class)
    lines: dict[int, list] = {0: [], 1: []}
    for row in sample.select("label", _sample_features("text").alias("x")).collect():
        if row["label"] in lines and row["x"]:
            lines[row["label"]].append(np.array(row["x"]).reshape(-1, N_FEATURES))
    if not (lines[0] and lines[1]):
        return ALL_CONTENT
    return LineField.fit(*spliced(np.concatenate(lines[1]), np.concatenate(lines[0])))


def check_text(field: LineField):
    """Column function giving the statistics of a text and the share of its words in content
    lines (0 without words)."""
    @F.arrow_udf("struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, "
                 "n_dup_lines: bigint, n_repeat_words: bigint, content_share: double>")
    def check(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for value in batch:
                text = value.as_py() or ""
                raw = text.encode()
                words = raw.split()
                features, counts, repeats = lines_of(text)
                content = sum(n for n, label in zip(counts, field.decode(features)) if label)
                out.append({"n_words": len(words), "word_chars": len(text) - _count(raw, _BLANKS),
                            "n_symbols": _count(raw, _SYMBOLS), "n_dup_lines": repeats,
                            "n_repeat_words": repeated_words(words),
                            "content_share": content / max(len(words), 1)})
            yield pa.array(out, _CHECKED)
    return check


def too_poor(checked: Column) -> Column:
    """Too short, or mostly repeated word runs."""
    n = checked.getField("n_words")
    return (n < MIN_WORDS) | (100 * checked.getField("n_repeat_words") > MAX_REPEATED_PERCENT * n)


def assess(docs: DataFrame, field: LineField, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """Per row: the id, the text's statistics, ``base_failed`` and ``kept``. Null and empty
    texts have no words and are not kept; repeated rows get equal results."""
    checked = docs.select(id_column, check_text(field)(text_column).alias("c"))
    failed = too_poor(F.col("c"))
    return checked.select(
        id_column, *[f"c.{f}" for f in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                        "n_repeat_words")],
        failed.alias("base_failed"),
        (~failed & (F.col("c.content_share") >= MIN_CONTENT_SHARE)).alias("kept"),
        "c.content_share")


def keep_good(docs: DataFrame, field: LineField, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts are kept."""
    checked = check_text(field)(text_column)
    rows = docs.select(F.struct("*").alias("doc"), checked.alias("c"))
    return rows.filter(~too_poor(F.col("c")) & (F.col("c.content_share") >= MIN_CONTENT_SHARE)) \
        .select("doc.*")

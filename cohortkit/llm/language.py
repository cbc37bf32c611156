"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the bytes of fixed-length windows; the strongest
response of each filter in a window feeds a softmax over the languages. The network is
trained with numpy on windows of labelled texts. A text's prediction averages over all of
its windows, so long and mixed texts count in full.

A filter's response is a sum of one table entry per byte. For prediction the tables are
combined for pairs of neighbouring bytes, which halves the look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.samples import per_class_sample

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
SAMPLE_PER_CLASS = 1500
WINDOWS_PER_TEXT = 2
UNKNOWN = "und"

_CHUNK = 128  # windows per array pass; keeps the arrays in the processor's cache


def has_letter(text: str) -> bool:
    """Whether a text holds a letter of any script; digits and fractions are none."""
    return any(map(str.isalpha, text))


def windows_of(raw: bytes) -> np.ndarray:
    """All fixed-length windows of a text; the last is padded with zero bytes."""
    padded = raw.ljust(-(-max(len(raw), 1) // WINDOW) * WINDOW, b"\0")
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW)


class ByteNetwork:
    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.p = {"bytes": rng.normal(0, 0.5, (256, EMBEDDING)),
                  "out": rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))),
                  "out_bias": np.zeros(len(languages))}
        for w in WIDTHS:
            self.p[f"filter{w}"] = rng.normal(0, (w * EMBEDDING) ** -0.5, (w, EMBEDDING, FILTERS))
            self.p[f"bias{w}"] = np.zeros(FILTERS)

    def _softmax(self, hidden: np.ndarray) -> np.ndarray:
        score = hidden @ self.p["out"] + self.p["out_bias"]
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy of windows ``x`` with language numbers ``y``.
        Only the window position with a filter's strongest response passes a gradient."""
        rows, filters = np.arange(len(x))[:, None], np.arange(FILTERS)
        hidden, best = [], {}
        for w in WIDTHS:
            tables = (self.p["bytes"] @ self.p[f"filter{w}"]).astype(np.float32)
            response = sum(tables[k][x[:, k:WINDOW - w + k + 1]] for k in range(w))
            best[w] = response.argmax(axis=1)
            top = response[rows, best[w], filters] + self.p[f"bias{w}"]
            hidden.append(np.maximum(top, 0))
        joined = np.concatenate(hidden, axis=1)
        error = self._softmax(joined)
        error[np.arange(len(y)), y] -= 1
        error /= len(y)
        grads = {"out": joined.T @ error, "out_bias": error.sum(axis=0),
                 "bytes": np.zeros_like(self.p["bytes"])}
        back = (error @ self.p["out"].T) * (joined > 0)
        for i, w in enumerate(WIDTHS):
            part = back[:, i * FILTERS:(i + 1) * FILTERS]
            grads[f"bias{w}"] = part.sum(axis=0)
            grads[f"filter{w}"] = np.empty_like(self.p[f"filter{w}"])
            for k in range(w):
                table = np.zeros((256, FILTERS))
                np.add.at(table, (x[rows, best[w] + k], filters), part)
                grads[f"filter{w}"][k] = self.p["bytes"].T @ table
                grads["bytes"] += table @ self.p[f"filter{w}"][k].T
        return grads

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 12, batch: int = 64,
            rate: float = 0.01) -> ByteNetwork:
        """Adam with a falling rate."""
        rng = np.random.default_rng(1)
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        step, total = 0, epochs * -(-len(x) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                picked = order[at:at + batch]
                step += 1
                for k, g in self.gradients(x[picked], y[picked]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    scale = rate * (1 - step / (total + 1)) / (1 - 0.9 ** step)
                    self.p[k] -= scale * mean[k] / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
        return self

    def prepare(self) -> ByteNetwork:
        """Build the pair tables used by :meth:`predict`."""
        self._steps = {}
        for w in WIDTHS:
            tables = (self.p["bytes"] @ self.p[f"filter{w}"]).astype(np.float32)
            pairs = [(k, (tables[k][:, None] + tables[k + 1]).reshape(65536, FILTERS))
                     for k in range(0, w - 1, 2)]
            self._steps[w] = pairs, tables[-1] if w % 2 else None
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probabilities of the languages for each window."""
        out = []
        for at in range(0, len(x), _CHUNK):
            part = x[at:at + _CHUNK]
            pair = part[:, :-1].astype(np.intp) * 256 + part[:, 1:]
            hidden = []
            for w in WIDTHS:
                n = WINDOW - w + 1
                pairs, last = self._steps[w]
                response = np.take(pairs[0][1], pair[:, :n], axis=0)
                for k, table in pairs[1:]:
                    response += np.take(table, pair[:, k:k + n], axis=0)
                if last is not None:
                    response += np.take(last, part[:, w - 1:w - 1 + n], axis=0)
                hidden.append(np.maximum(response.max(axis=1) + self.p[f"bias{w}"], 0))
            out.append(self._softmax(np.concatenate(hidden, axis=1)))
        return np.concatenate(out)


def fit_network(docs: DataFrame, label: str = "lang", per_class: int = SAMPLE_PER_CLASS,
                id_column: str = "doc_id", text_column: str = "text") -> ByteNetwork | None:
    """Train on windows of at most about ``per_class`` texts of each non-null label; None
    without labelled texts. A third of the windows is shortened, so short texts are learnt too."""
    length = F.length(text_column)
    places = [F.substring(F.col(text_column), (F.pmod(
        F.xxhash64(F.col(id_column), F.lit(i)), F.greatest(length - WINDOW, F.lit(1))) + 1)
        .cast("int"), F.lit(WINDOW)) for i in range(WINDOWS_PER_TEXT)]
    sample = per_class_sample(docs.filter(length > 0), label, per_class, id_column)
    rows = sample.select(id_column, label, F.posexplode(F.array(*places)).alias("i", "part")) \
        .orderBy(id_column, "i", "part").collect()
    rows = [r for r in rows if has_letter(r["part"])]
    if not rows:
        return None
    languages = sorted({r[label] for r in rows})
    rng = np.random.default_rng(2)
    x = []
    for row in rows:
        raw = row["part"].encode()
        if rng.random() < 0.33:
            raw = raw[:rng.integers(15, 120)]
        x.append(windows_of(raw[:WINDOW])[0])
    return ByteNetwork(languages).fit(np.array(x), np.array([languages.index(r[label]) for r in rows]))


def language_of(network: ByteNetwork | None):
    """Column function giving ``lang_pred`` and its ``score`` for each text. Texts that are
    null or have no letter, and all texts without a network, are UNKNOWN with score 0."""
    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ready = network.prepare() if network else None
        for batch in batches:
            found = []
            for value in batch:
                text = value.as_py()
                if ready is None or not text or not has_letter(text):
                    found.append((UNKNOWN, 0.0))
                    continue
                raw = text.encode()
                each = ready.predict(windows_of(raw))
                weights = np.full(len(each), WINDOW)
                weights[-1] = len(raw) - WINDOW * (len(each) - 1)
                mean = weights @ each / len(raw)
                found.append((ready.languages[int(mean.argmax())], float(min(mean.max(), 1.0))))
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])
    return predict

"""Language of whole texts from a bidirectional gated recurrent network over bytes.

Texts are read in windows of ``WINDOW`` bytes, each from a blank state in both
directions, so that thousands of windows advance together. The network gives every
byte a probability per language; a document's are the mean over all its bytes. It
is trained in numpy by backpropagation through time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaspark.llm import texts as X
from notaspark.llm.frames import bounded_sample, map_batches
from notaspark.sources.tables import read_table

WINDOW, UNITS = 32, 8
TRAINING_ROWS = 2_000       # labelled documents the network learns from, at most
STEPS, BATCH, RATE = 250, 512, 0.02
CHUNK = 4096                # windows that advance together when predicting
UNKNOWN = "und"
_GATES = ("z", "r", "n")


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows as rows of bytes (0 after the end), their text's row and length."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    row = np.repeat(np.arange(len(sizes)), counts)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    length = np.minimum(sizes[row] - start, WINDOW)
    at = (offsets[row] + start)[:, None] + np.arange(WINDOW)
    inside = np.arange(WINDOW) < length[:, None]
    padded = np.append(data, np.zeros(WINDOW, np.uint8))
    return np.where(inside, padded[np.minimum(at, len(data))], 0), row, length


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= np.float32(0.5)
    np.tanh(x, out=x)
    x += np.float32(1)
    x *= np.float32(0.5)
    return x


class Network:
    """Weights by name: ``f`` and ``b`` are the directions, each gate has input and state weights."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        normal = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        self.weights = {"bias": np.zeros(len(languages), np.float32)}
        for way in "fb":
            self.weights[f"{way}out"] = normal(0.3, UNITS, len(languages))
            for gate in _GATES:
                self.weights[f"{way}{gate}in"] = normal(0.5, 256, UNITS)
                self.weights[f"{way}{gate}state"] = normal(0.3, UNITS, UNITS)

    def _states(self, batch: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """State after each byte, in text order: (WINDOW, windows, UNITS)."""
        w = self.weights
        inputs = [w[f"{way}{g}in"] for g in _GATES]
        z_state, r_state, n_state = (w[f"{way}{g}state"] for g in _GATES)
        out = np.empty((WINDOW, len(batch), UNITS), np.float32)
        h = np.zeros((len(batch), UNITS), np.float32)
        for t in range(WINDOW) if way == "f" else range(WINDOW - 1, -1, -1):
            byte = batch[:, t]
            z, r, n = (np.take(table, byte, 0) for table in inputs)
            z += h @ z_state
            r += h @ r_state
            z, r = _sigmoid(z), _sigmoid(r)
            carried = h @ n_state
            n += r * carried
            np.tanh(n, out=n)
            if trace is not None:
                trace.append((t, h, z, r, n, carried))
            h = n + z * (h - n)
            out[t] = h
        return out

    def _probabilities(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        scores = forward @ self.weights["fout"] + backward @ self.weights["bout"] + self.weights["bias"]
        np.exp(scores - scores.max(-1, keepdims=True), out=scores)
        return scores / scores.sum(-1, keepdims=True)

    def label(self, batch: np.ndarray) -> np.ndarray:
        """Probability of each language at each byte: (WINDOW, windows, languages)."""
        return self._probabilities(self._states(batch, "f"), self._states(batch, "b"))

    def gradients(self, batch: np.ndarray, truth: np.ndarray, inside: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over all bytes, by backpropagation through time."""
        traces: dict[str, list] = {"f": [], "b": []}
        states = {way: self._states(batch, way, traces[way]) for way in "fb"}
        error = self._probabilities(states["f"], states["b"])
        error[:, np.arange(len(batch)), truth] -= 1
        error *= (inside.T / inside.sum())[:, :, None].astype(np.float32)
        grads = {"bias": error.sum((0, 1))}
        for way in "fb":
            w = {g: self.weights[f"{way}{g}state"] for g in _GATES}
            grads[f"{way}out"] = np.einsum("tbu,tbk->uk", states[way], error)
            to_state = error @ self.weights[f"{way}out"].T
            inputs = {g: np.zeros((WINDOW, len(batch), UNITS), np.float32) for g in _GATES}
            state_grads = {g: np.zeros((UNITS, UNITS), np.float32) for g in _GATES}
            later = np.zeros((len(batch), UNITS), np.float32)
            for t, h, z, r, n, carried in reversed(traces[way]):
                d = later + to_state[t]
                dn = d * (1 - z) * (1 - n * n)
                dz = d * (h - n) * z * (1 - z)
                dr = dn * carried * r * (1 - r)
                inputs["z"][t], inputs["r"][t], inputs["n"][t] = dz, dr, dn
                back = {"z": dz, "r": dr, "n": dn * r}
                later = d * z
                for g in _GATES:
                    state_grads[g] += h.T @ back[g]
                    later += back[g] @ w[g].T
            flat = batch.T.reshape(-1)
            for g in _GATES:
                grads[f"{way}{g}state"] = state_grads[g]
                grads[f"{way}{g}in"] = np.stack(
                    [np.bincount(flat, column, 256) for column in inputs[g].reshape(-1, UNITS).T], 1)
        return grads

    def train(self, batch: np.ndarray, truth: np.ndarray, length: np.ndarray, seed: int = 0) -> None:
        """Adam over random batches of windows."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, STEPS + 1):
            pick = rng.integers(0, len(batch), BATCH)
            grads = self.gradients(batch[pick], truth[pick], np.arange(WINDOW) < length[pick, None])
            rate = RATE * min(1.0, 2 * (1 - step / (STEPS + 1)))
            for name, g in grads.items():
                first[name] = 0.9 * first[name] + 0.1 * g
                second[name] = 0.99 * second[name] + 0.01 * g * g
                change = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] = (self.weights[name] - rate * change).astype(np.float32)

    def predict(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Language and score of each text; ``und`` with score 0 where it has no letter."""
        means = [np.zeros((0, len(self.languages)))]
        for slab in X.slabs(texts):
            batch, row, length = windows(slab.data, slab.offsets)
            total = np.zeros((slab.rows, len(self.languages)))
            for at in range(0, len(batch), CHUNK):
                part = slice(at, at + CHUNK)
                p = self.label(batch[part])
                p *= (np.arange(WINDOW)[:, None] < length[part])[:, :, None]
                sums = p.sum(0)
                for k in range(len(self.languages)):
                    total[:, k] += np.bincount(row[part], sums[:, k], slab.rows)
            means.append(total / np.maximum(np.diff(slab.offsets), 1)[:, None])
        mean = np.concatenate(means)
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        names = np.array(self.languages, object)[mean.argmax(1)]
        return {"lang_pred": pa.array(np.where(letters, names, UNKNOWN), pa.string()),
                "score": np.where(letters, np.clip(mean.max(1), 0, 1), 0.0)}


def train_network(sample: list[tuple[str, str]]) -> Network:
    """A network for the languages of (text, language) pairs."""
    languages = sorted({lang for _, lang in sample})
    network = Network(languages or [UNKNOWN])
    data, offsets = X.flat_bytes(pa.array([text for text, _ in sample], pa.string()))
    batch, row, length = windows(data, offsets)
    if len(languages) > 1 and len(batch):
        number = np.array([languages.index(lang) for _, lang in sample])
        network.train(batch, number[row], length)
    return network


def identify_languages(documents: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Each row's ``lang_pred`` and ``score``, with ``held_out``.

    Rows whose crc32(doc_id) is divisible by 5 are held out of training; the
    others teach if they have a text and a language. Only the text decides a
    prediction. Null texts and texts without a letter are ``und``.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    known = documents.where(~held_out & F.col("text").isNotNull() & F.col("lang").isNotNull())
    sample = bounded_sample(known, training_rows, "doc_id", "lang", "text").select("text", "lang").collect()
    network = train_network([(r.text, r.lang) for r in sample])
    return map_batches(documents.select("doc_id", held_out.alias("held_out"), "text"),
                       lambda b: network.predict(b.column(2)), "lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(read_table(spark, tables_dir, "documents"))

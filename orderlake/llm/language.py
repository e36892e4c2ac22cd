"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text; the strongest
response of each filter feeds a softmax over the languages. The network is trained with numpy on a
bounded sample of labelled texts. Documents are then classified window by
window, over their whole length, with the windows' evidence averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm import tokens
from orderlake.llm.storage import without

UNKNOWN = "und"
_LENGTH = 200  # bytes of a window
_WIDTHS = (2, 3, 4)
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows, padded with zeros if short, and each window's text.

    The last window of a longer text reaches back so that it is full.
    """
    sizes = np.diff(bounds)
    count = -(-sizes // _LENGTH)
    text = np.repeat(np.arange(len(sizes)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    start = np.minimum(number * _LENGTH, np.maximum(sizes[text] - _LENGTH, 0))
    places = start[:, None] + np.arange(_LENGTH)
    inside = places < sizes[text][:, None]
    out = np.zeros(places.shape, np.uint8)
    out[inside] = tokens.LOWER[data[(bounds[:-1][text][:, None] + places)[inside]]]
    return out, text


@dataclass
class Network:
    languages: list[str]
    weights: dict[str, np.ndarray]

    @staticmethod
    def fit(texts: list[str], languages: list[str], filters: int = 16, size: int = 8, epochs: int = 8,
            rate: float = 0.01, seed: int = 7) -> Network:
        """Trains on the windows of ``texts`` with Adam."""
        names = sorted(set(languages))
        rng = np.random.default_rng(seed)
        x, text = windows(*tokens.flat(pa.array(texts, pa.string())))
        y = np.searchsorted(names, languages)[text]
        w = {"bytes": rng.normal(0, 0.5, (256, size)), "out": rng.normal(0, 0.1, (filters * len(_WIDTHS), len(names))), "bias": np.zeros(len(names))}
        w |= {f"conv{k}": rng.normal(0, (k * size) ** -0.5, (k * size, filters)) for k in _WIDTHS}
        w = {k: v.astype(np.float32) for k, v in w.items()}
        first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), 64):
                step += 1
                rows = order[at : at + 64]
                for k, g in Network._gradients(w, x[rows], y[rows], filters, size).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    w[k] -= rate * (1 - epoch / epochs) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        return Network(names, w)

    @staticmethod
    def _gradients(w: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray, filters: int, size: int) -> dict[str, np.ndarray]:
        coded, n = w["bytes"][x], len(x)
        strongest, patches, places = [], [], []
        for k in _WIDTHS:
            view = sliding_window_view(coded, k, axis=1).transpose(0, 1, 3, 2).reshape(n, -1, k * size)
            response = view @ w[f"conv{k}"]
            place = response.argmax(1)
            places.append(place)
            strongest.append(np.take_along_axis(response, place[:, None], 1)[:, 0])
            patches.append(view[np.arange(n)[:, None], place])
        hidden = np.maximum(np.concatenate(strongest, 1), 0)
        error = _softmax(hidden @ w["out"] + w["bias"])
        error[np.arange(n), y] -= 1
        error /= n
        out = {"out": hidden.T @ error, "bias": error.sum(0), "bytes": np.zeros_like(w["bytes"])}
        back = (error @ w["out"].T) * (hidden > 0)
        for i, k in enumerate(_WIDTHS):
            own = back[:, i * filters : (i + 1) * filters]
            out[f"conv{k}"] = np.einsum("nf,nfd->df", own, patches[i])
            to_bytes = (own[:, :, None] * w[f"conv{k}"].T).reshape(n, filters, k, size)
            at = x[np.arange(n)[:, None, None], places[i][:, :, None] + np.arange(k)]
            np.add.at(out["bytes"], at, to_bytes)
        return out

    def tables(self) -> list[list[np.ndarray]]:
        """For each width and each place in a filter, what every byte adds to the filters' responses."""
        size = self.weights["bytes"].shape[1]
        return [[self.weights["bytes"] @ self.weights[f"conv{k}"][j * size : (j + 1) * size] for j in range(k)] for k in _WIDTHS]

    def evidence(self, x: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """Each window's score for each language."""
        out = []
        for at in range(0, len(x), 64):
            part = x[at : at + 64]
            strongest = []
            for table in tables:
                n = _LENGTH - len(table) + 1
                response = table[0].take(part[:, :n], 0)
                for j, one in enumerate(table[1:], 1):
                    response += one.take(part[:, j : j + n], 0)
                strongest.append(response.max(1))
            out.append(np.maximum(np.concatenate(strongest, 1), 0) @ self.weights["out"] + self.weights["bias"])
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)), np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def train(docs: DataFrame, use: Column | None = None, key: str = "doc_id", text: str = "text", language: str = "lang",
          per_language: int = 1500) -> Network | None:
    """A network trained on about ``per_language`` labelled documents of each language, two passages of each.

    ``use`` restricts which documents may be learned from. The sample depends on hashes of
    keys and texts only, and takes equal passages once, so missing keys and copies don't make it larger. Returns None if there is no labelled text.
    """
    rows = docs.where(F.col(language).isNotNull() & (F.length(text) > 0))
    rows = rows if use is None else rows.where(use)
    counts = dict(tuple(r) for r in rows.groupBy(language).count().collect())
    if not counts:
        return None
    share = F.lit(0)
    for name, n in counts.items():
        share = F.when(F.col(language) == name, min(1_000_000, per_language * 1_000_000 // n + 1)).otherwise(share)
    rows = rows.where(F.pmod(F.xxhash64(key, text), F.lit(1_000_000)) < share)
    passages = F.array(*[
        F.col(text).substr((F.pmod(F.xxhash64(key, F.lit(k)), F.greatest(F.length(text) - 300, F.lit(1))) + 1).cast("int"), F.lit(300))
        for k in range(2)
    ])
    sample = rows.select(F.explode(passages).alias("passage"), language).distinct().orderBy("passage", language).collect()
    return Network.fit([r[0] for r in sample], [r[1] for r in sample])


def identify(docs: DataFrame, network: Network | None, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1), and drops the text unless ``keep_text``.

    A text that is NULL or has no letter is ``und`` with score 0, and so is every text without a network.
    """
    docs = without(docs, "lang_pred", "score")
    names = [c for c in docs.columns if keep_text or c != text]
    model = docs.sparkSession.sparkContext.broadcast(network)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.value.tables() if model.value else None
        for batch in tokens.slices(batches, text, 1 << 20):
            column = batch.column(text)
            data, bounds = tokens.flat(column)
            readable = tokens.sums(_LETTER[data], bounds) > 0
            for i in np.flatnonzero(~readable & (np.diff(bounds) > 0)):
                readable[i] = any(c.isalpha() for c in column[int(i)].as_py())
            languages, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            if tables and readable.any():
                x, of = windows(data, bounds)
                total = np.zeros((batch.num_rows, len(model.value.languages)))
                np.add.at(total, of, model.value.evidence(x, tables))
                chance = _softmax(total / np.maximum(np.bincount(of, minlength=batch.num_rows), 1)[:, None])
                languages[readable] = np.array(model.value.languages, object)[chance.argmax(1)][readable]
                scores[readable] = chance.max(1)[readable]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(languages, pa.string()), pa.array(scores)], [*names, "lang_pred", "score"]
            )

    return docs.mapInArrow(classify, docs.select(*names).schema.add("lang_pred", "string").add("score", "double"))

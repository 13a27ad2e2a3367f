"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's bytes in both directions, gives every position a
distribution over the languages, and a text gets the mean over its positions.
Training runs backpropagation through time in numpy on a bounded sample of
labelled windows; prediction covers whole texts, in windows of a fixed length
that are read side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_package
from .wordarrays import blocks

UNKNOWN = "und"
UNITS = 8
TRAIN_BYTES, READ_BYTES = 48, 128
#: Windows that are read side by side.
LANES = 2048


@dataclass
class Network:
    """``inputs`` (2, 3 * units, 256), ``recurrent`` (2, 3 * units, units), ``outputs`` (2, languages, units), ``bias`` (languages, 1)."""

    languages: list[str]
    weights: list[np.ndarray]


def _read(inputs, recurrent, steps, keep=None):
    """Hidden states after each step, for byte columns ``steps`` (time, lanes).  ``keep`` collects what training needs."""
    units = recurrent.shape[1]
    h = np.zeros((units, steps.shape[1]), np.float32)
    states = np.empty((len(steps), *h.shape), np.float32)
    for t, column in enumerate(steps):
        x = np.take(inputs, column, axis=1, mode="clip")
        u = recurrent @ h
        gate = x[: 2 * units]
        gate += u[: 2 * units]
        # The logistic function, as a hyperbolic tangent of half the argument.
        gate *= np.float32(0.5)
        np.tanh(gate, out=gate)
        gate *= np.float32(0.5)
        gate += np.float32(0.5)
        z, r = gate[:units], gate[units:]
        new = r * u[2 * units :]
        new += x[2 * units :]
        np.tanh(new, out=new)
        if keep is not None:
            keep.append((h, z, r, new, u[2 * units :]))
        h = h - new
        h *= z
        h += new
        states[t] = h
    return states


def _softmax(x: np.ndarray, axis: int) -> np.ndarray:
    x = np.exp(x - x.max(axis=axis, keepdims=True))
    return x / x.sum(axis=axis, keepdims=True)


def _gradients(weights, steps, labels):
    """Gradients of the mean cross-entropy of all positions, by backpropagation through time."""
    inputs, recurrent, outputs, bias = weights
    n_steps, lanes = steps.shape
    units = recurrent.shape[2]
    kept = [[], []]
    turned = [steps, steps[::-1]]
    states = [_read(inputs[d], recurrent[d], turned[d], kept[d]) for d in (0, 1)]
    states[1] = states[1][::-1]
    wrong = _softmax(outputs[0] @ states[0] + outputs[1] @ states[1] + bias, 1)
    wrong[:, labels, np.arange(lanes)] -= 1
    wrong /= n_steps * lanes
    grads = [np.zeros_like(w) for w in weights]
    grads[3] += wrong.sum(axis=(0, 2))[:, None]
    for d in (0, 1):
        grads[2][d] = np.einsum("tlb,tub->lu", wrong, states[d], optimize=True)
        into = (outputs[d].T @ wrong)[:: 1 - 2 * d]
        back = np.zeros((units, lanes), np.float32)
        pre = np.empty((n_steps, 3 * units, lanes), np.float32)
        for t in range(n_steps - 1, -1, -1):
            h, z, r, new, u = kept[d][t]
            dh = into[t] + back
            dn = dh * (1 - z) * (1 - new * new)
            dz = dh * (h - new) * z * (1 - z)
            dr = dn * u * r * (1 - r)
            pre[t] = np.concatenate([dz, dr, dn])
            inner = np.concatenate([dz, dr, dn * r])
            grads[1][d] += inner @ h.T
            back = dh * z + recurrent[d].T @ inner
        order = turned[d].ravel()
        flat = pre.transpose(1, 0, 2).reshape(3 * units, -1)
        for k in range(3 * units):
            grads[0][d, k] = np.bincount(order, flat[k], 256)
    return grads


def train(windows: list[bytes], names: list[str], steps: int = 240, lanes: int = 384, rate: float = 0.02, seed: int = 3) -> Network:
    """Fit the network to labelled byte windows with Adam; every language weighs the same."""
    languages = sorted(set(names))
    usable = [(w, n) for w, n in zip(windows, names) if len(w) >= TRAIN_BYTES]
    usable = usable or [(w.ljust(TRAIN_BYTES), n) for w, n in zip(windows, names)]
    if len(languages) < 2:
        usable = []
    rng = np.random.default_rng(seed)
    count = len(languages)
    shapes = [(2, 3 * UNITS, 256), (2, 3 * UNITS, UNITS), (2, count, UNITS), (count, 1)]
    weights = [(rng.normal(0, s, shape)).astype(np.float32) for s, shape in zip((0.3, 0.3, 0.3, 0), shapes)]
    if usable:
        data = np.array([np.frombuffer(w[:TRAIN_BYTES], np.uint8) for w, _ in usable])
        label = np.array([languages.index(n) for _, n in usable])
        chance = 1 / np.bincount(label, minlength=count)[label]
        chance /= chance.sum()
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            pick = rng.choice(len(data), lanes, p=chance)
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            for w, g, m, v in zip(weights, _gradients(weights, data[pick].T, label[pick]), mean, square):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= (pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return Network(languages, weights)


def fit_language_model(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id", texts_per_language: int = 500) -> Network | None:
    """Train on about ``texts_per_language`` texts of each language, four windows from each, wherever they lie.

    The sample is chosen by a hash of the key and text, so it is the same in
    every run.  Rows without text or label are ignored; None if there are no others.
    """
    usable = labelled.select(F.col(label).alias("name"), F.col(text).alias("text"), F.col(key).alias("key")).dropna(subset=["name", "text"])
    # Stored, so that Spark knows its size and need not shuffle texts for a short table.
    counts = cut_lineage(usable.groupBy("name").agg(F.count("*").alias("n")))
    draw = F.pmod(F.xxhash64("key", "text"), F.lit(1 << 30)) / float(1 << 30)
    length = F.greatest(F.char_length("text") - TRAIN_BYTES, F.lit(1))
    at = [F.pmod(F.xxhash64(F.lit(k), "key", "text"), length) + 1 for k in range(4)]
    picked = (
        usable.join(counts, "name").filter(draw * F.col("n") < texts_per_language)
        .select("name", F.explode(F.array(*(F.substring(F.col("text"), a.cast("int"), F.lit(TRAIN_BYTES)) for a in at))).alias("window"))
    )
    rows = sorted((r["name"], r["window"].encode()) for r in picked.collect())
    return train([w for _, w in rows], [n for n, _ in rows]) if rows else None


def position_means(network: Network, data: np.ndarray, offsets: np.ndarray, certainty: bool = False) -> np.ndarray:
    """Mean distribution over the languages (texts, languages) of each text's positions.

    With ``certainty``, a last column has the mean of each position's highest chance.
    """
    inputs, recurrent, outputs, bias = network.weights
    size = np.diff(offsets)
    parts = -(-size // READ_BYTES)
    row = np.repeat(np.arange(len(size)), parts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
    # Windows of a text are equally long, so hardly any lane is read past its end.
    start = offsets[row] + size[row] * nth // parts[row]
    length = offsets[row] + size[row] * (nth + 1) // parts[row] - start
    total = np.zeros((len(bias) + certainty, len(size)))
    order = np.argsort(length, kind="stable")
    for i in range(0, len(order), LANES):
        lane = order[i : i + LANES]
        n_steps = int(length[lane].max())
        clock = np.arange(n_steps)[:, None]
        ahead = data[np.minimum(start[lane] + clock, len(data) - 1)]
        # Read backwards from each window's own end; what lies beyond its start is left out below.
        behind = data[np.maximum(start[lane] + length[lane] - 1 - clock, 0)]
        first, second = _read(inputs[0], recurrent[0], ahead), _read(inputs[1], recurrent[1], behind)
        short = int(length[lane].min())
        sums = np.zeros((len(total), len(lane)), np.float32)
        for t in range(n_steps):
            if short == n_steps:
                other = second[n_steps - 1 - t]
            else:
                other = second[np.maximum(length[lane] - 1 - t, 0), :, np.arange(len(lane))].T
            chance = np.exp(outputs[0] @ first[t] + outputs[1] @ other + bias)
            chance /= chance.sum(axis=0)
            if t >= short:
                chance *= t < length[lane]
            sums[: len(bias)] += chance
            if certainty:
                sums[-1] += chance.max(axis=0)
        for k in range(len(total)):
            total[k] += np.bincount(row[lane], sums[k], len(size))
    return (total / np.maximum(size, 1)).T


def identify_language(docs: DataFrame, network: Network | None, text: str = "text", certainty: bool = False) -> DataFrame:
    """``docs`` with lang_pred and score, the mean chance of that language over the text's positions.

    lang_pred is ``und`` and the score 0 if the text is null or has no letter,
    or if there is no network.  With ``certainty``, a column of that name has the
    mean chance of each position's own best language, which is also high where
    a text changes between languages.  Columns with these names are replaced.
    """
    new = ["lang_pred", "score"] + ["certainty"] * certainty
    if network is None:
        return docs.withColumns({n: F.lit(UNKNOWN if n == "lang_pred" else 0.0) for n in new})
    ship_package(docs.sparkSession)
    docs = docs.drop(*new)
    names, body, letters = docs.columns, "language: text", "language: letters"

    def predict(batches):
        for batch in batches:
            means = [position_means(network, data, offsets, certainty) for _, _, data, offsets in blocks(batch.column(body))]
            mean = np.concatenate(means or [np.zeros((0, len(network.languages) + certainty))])
            known = batch.column(letters).to_numpy(zero_copy_only=False)
            best = mean[:, : len(network.languages)].argmax(axis=1)
            name = np.where(known, np.array(network.languages, object)[best], UNKNOWN)
            scores = [np.where(known, np.clip(x, 0, 1), 0.0) for x in (mean[np.arange(len(mean)), best], mean[:, -1])[: 1 + certainty]]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(name, pa.string()), *map(pa.array, scores)], [*names, *new])

    schema = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes) + ", lang_pred string, score double" + ", certainty double" * certainty
    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return docs.select("*", F.col(text).cast("string").alias(body), readable.alias(letters)).mapInArrow(predict, schema)

"""Language identification by a bidirectional gated recurrent network over bytes.

Two small gated recurrent units read a stretch of text, one from each end. At
every byte their joined states give language probabilities, and a document's
prediction is the mean over all its bytes. The network is trained here, by
backpropagation through time on a bounded sample of labelled texts, and then
reads every text whole, many stretches side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spans import blocks

UNKNOWN = "und"
#: Bytes that the network reads at a time; its state starts afresh with each stretch.
STRETCH = 64
#: Stretches that a worker reads side by side.
WIDTH = 1_024
HIDDEN = 8
#: Bound of the training sample: labelled documents per language, and stretches of each.
SAMPLES_PER_LANGUAGE = 500
STRETCHES = 4
STEPS = 240
BATCH = 128


class Model(NamedTuple):
    languages: list[str]
    weights: dict[str, np.ndarray]


def start_weights(n_languages: int, hidden: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    w = {"out": rng.normal(0, 0.1, (n_languages, 2 * hidden)), "out_bias": np.zeros((n_languages, 1))}
    for side in "fb":
        w[f"{side}_gate_in"] = rng.normal(0.3, 0.1, (256, hidden))
        w[f"{side}_state_in"] = rng.normal(0, 0.5, (256, hidden))
        w[f"{side}_gate"] = rng.normal(0, 0.1, (hidden, hidden))
        w[f"{side}_state"] = rng.normal(0, 0.4, (hidden, hidden))
    return {k: v.astype(np.float32) for k, v in w.items()}


def read(w: dict[str, np.ndarray], side: str, data: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States (time, batch, hidden) of one unit over bytes (time, batch); ``keep`` gets what the backward pass needs.

    The unit has one gate that both forgets and updates. The gate is linear
    between 0 and 1, and new states are squashed by x / (1 + |x|); both are
    far cheaper than exponentials, which would take most of the time.
    """
    gate_in, state_in, gate_w, state_w = (w[f"{side}_{name}"] for name in ("gate_in", "state_in", "gate", "state"))
    shape = data.shape[1], gate_w.shape[0]
    state = np.zeros(shape, gate_w.dtype)
    out = np.empty((len(data), *shape), gate_w.dtype)
    product, size = np.empty_like(state), np.empty_like(state)
    for t in range(len(data)) if side == "f" else range(len(data) - 1, -1, -1):
        at = data[t]
        gate, fresh = np.take(gate_in, at, axis=0), np.take(state_in, at, axis=0)
        gate += np.matmul(state, gate_w, out=product)
        np.maximum(gate, 0, out=gate)
        np.minimum(gate, 1, out=gate)
        fresh += np.matmul(np.multiply(gate, state, out=size), state_w, out=product)
        np.abs(fresh, out=size)
        size += 1
        fresh /= size
        if keep is not None:
            keep.append((t, state, gate, fresh))
        np.subtract(fresh, state, out=product)
        product *= gate
        state = np.add(state, product, out=out[t])
    return out


def probabilities(w: dict[str, np.ndarray], data: np.ndarray, keep: dict[str, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Language probabilities (language, position) of bytes (time, batch), and the joined states they come from."""
    both = [read(w, side, data, keep and keep[side]) for side in "fb"]
    states = np.concatenate([x.reshape(data.size, -1) for x in both], axis=1)
    scores = w["out"] @ states.T
    scores += w["out_bias"]
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores, states


def gradients(w: dict[str, np.ndarray], data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean cross-entropy over all positions of a batch, by backpropagation through time."""
    kept = {"f": [None], "b": [None]}
    error, states = probabilities(w, data, kept)
    error[np.tile(labels, len(data)), np.arange(data.size)] -= 1
    error /= data.size
    g = {"out": error @ states, "out_bias": error.sum(axis=1, keepdims=True)}
    h = w["f_gate"].shape[0]
    back = (error.T @ w["out"]).reshape(*data.shape, 2 * h)
    for at, side in enumerate("fb"):
        gate_w, state_w = w[f"{side}_gate"], w[f"{side}_state"]
        new = {k: np.zeros_like(w[f"{side}_{k}"]) for k in ("gate_in", "state_in", "gate", "state")}
        carried = np.zeros_like(back[0, :, :h])
        for t, before, gate, fresh in reversed(kept[side][1:]):
            d = carried + back[t, :, at * h : (at + 1) * h]
            d_fresh = d * gate * (1 - np.abs(fresh)) ** 2
            d_gated = d_fresh @ state_w.T
            d_gate = (d * (fresh - before) + d_gated * before) * ((gate > 0) & (gate < 1))
            carried = d * (1 - gate) + d_gated * gate + d_gate @ gate_w.T
            new["state"] += (gate * before).T @ d_fresh
            new["gate"] += before.T @ d_gate
            np.add.at(new["gate_in"], data[t], d_gate)
            np.add.at(new["state_in"], data[t], d_fresh)
        g |= {f"{side}_{k}": v for k, v in new.items()}
    return g


def train(texts: list[bytes], labels: list[str], seed: int = 1, hidden: int = HIDDEN, steps: int = STEPS) -> Model:
    """Fit the network with Adam; deterministic for the same samples in the same order."""
    languages = sorted(set(labels))
    if not languages:
        return Model([], {})
    rng = np.random.default_rng(seed)
    data = np.stack([np.frombuffer(t[:STRETCH].ljust(STRETCH, b" "), np.uint8) for t in texts])
    target = np.searchsorted(languages, labels)
    w = start_weights(len(languages), hidden, rng)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(data), BATCH)
        rate = 0.02 * (1 - (step - 1) / steps) + 0.001
        for k, g in gradients(w, data[rows].T, target[rows]).items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.98 * square[k] + 0.02 * g * g
            w[k] = (w[k] - rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.98**step)) + 1e-8)).astype(np.float32)
    return Model(languages, w)


def sample(docs: DataFrame, usable: Column, per_language: int = SAMPLES_PER_LANGUAGE) -> tuple[list[bytes], list[str]]:
    """Stretches and their languages, from random places of about ``per_language`` random documents each.

    Documents are chosen by a hash of their id, so the same table gives the
    same sample. Only the chosen stretches leave Spark.
    """
    labelled = docs.where(usable & F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n_labelled"))
    u = (F.xxhash64("doc_id", F.lit(1)).bitwiseAND(F.lit((1 << 40) - 1))) / float(1 << 40)
    chosen = labelled.join(F.broadcast(counts), "lang").where(u < per_language / F.col("n_labelled"))
    place = lambda k: F.pmod(F.xxhash64("doc_id", F.lit(2 + k)), F.greatest(F.length("text") - STRETCH, F.lit(0)) + 1).cast("int") + 1
    stretches = F.array(*[F.substring("text", place(k), F.lit(STRETCH)).cast("binary") for k in range(STRETCHES)])
    rows = chosen.select("doc_id", F.explode(stretches).alias("text"), "lang").collect()
    rows = sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id or 0, r.lang, bytes(r.text)))
    return [bytes(r.text) for r in rows], [r.lang for r in rows]


def document_probabilities(model: Model, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """(document, language): mean probabilities over all bytes of each document."""
    lengths = np.diff(bounds)
    pieces = -(-lengths // STRETCH)
    owner = np.repeat(np.arange(len(lengths)), pieces)
    part = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = bounds[owner] + part * STRETCH
    sizes = np.minimum(STRETCH, bounds[owner + 1] - starts)
    padded = np.concatenate([data, np.full(STRETCH, 32, np.uint8)])
    total = np.zeros((len(lengths), len(model.languages)))
    for at in range(0, len(owner), WIDTH):
        rows = slice(at, at + WIDTH)
        inside = np.arange(STRETCH)[:, None] < sizes[rows][None, :]
        text = np.where(inside, padded[starts[rows][None, :] + np.arange(STRETCH)[:, None]], np.uint8(32))
        p = probabilities(model.weights, text)[0].reshape(-1, *text.shape)
        np.add.at(total, owner[rows], (p * inside).sum(axis=1).T)
    return total / np.maximum(lengths, 1)[:, None]


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with lang_pred and score (its probability); existing columns of these names are replaced.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there was nothing to learn from.
    """

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found, scores = [], []
            for block in blocks(texts):
                p = document_probabilities(model, block.data, block.bounds)
                best = p.argmax(axis=1)
                found += [model.languages[i] for i in best]
                scores.append(np.clip(p[np.arange(len(p)), best], 0, 1))
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())], names=["lang", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    if not model.languages:
        return docs.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    # Called nondeterministic, so that a filter on the prediction doesn't make Spark predict twice.
    guess = F.arrow_udf(predict, "lang string, score double").asNondeterministic()
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    row = F.struct(*[F.col(c) for c in kept]).alias("row")
    guessed = docs.select(row, guess(F.coalesce("text", F.lit(""))).alias("guess"), readable.alias("readable"))
    return guessed.select(
        "row.*",
        F.when(F.col("readable"), F.col("guess.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("readable"), F.col("guess.score")).otherwise(0.0).alias("score"),
    )

"""Toxicity by a bidirectional gated recurrent network with attention pooling, in numpy.

A word enters the network as the sum of its own vector and the mean vector of its
character trigrams, so unseen forms of a known insult are close to it. The network reads
overlapping windows of words in both directions, attention pools the states of a window,
and a text is as toxic as its most toxic window: one insult in a long text counts.

Labels belong to whole texts. Fitting starts from the windows of toxic texts with the most
telling words, and after each round takes the windows that the network itself rates
highest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm.labelled import labelled_sample
from geoenrich.llm.words import word_blocks

#: Labelled texts of each label to learn from at most, and their longest length.
FIT_EACH = 1_500
FIT_CHARACTERS = 10_000
WINDOW, STEP = 24, 16
WORD_ROWS, TRIGRAM_ROWS, WIDTH, HIDDEN = 1 << 14, 1 << 14, 12, 8
#: Rounds of picking windows, and in each the passes over them and the fewest steps.
ROUNDS, PASSES, LEAST_STEPS, BATCH = 3, 3, 60, 256
BLOCK_WINDOWS = 8_192
#: Text that is read into windows at once, and windows in a part of a longer text.
GROUP_BYTES, PART_WINDOWS = 500_000, 4_096

#: Letters, digits and bytes over 0x7F stay, A-Z in lower case; all else parts words.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 0x80 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _summed(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of the values that belong to each row of a table."""
    return np.stack([np.bincount(rows, column, size) for column in values.T], axis=1).astype(np.float32)


@dataclass
class Vocabulary:
    """The distinct words of some texts: row in the word table, trigram rows, and where they end."""

    rows: np.ndarray
    trigrams: np.ndarray
    ends: np.ndarray


def read_windows(texts) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """Distinct words, windows of word numbers (0 pads), and the text of each window.

    Every text has a window; one without words has only padding.
    """
    plain = [t.translate(_PLAIN) if t else b"" for t in texts]
    windows, owners, forms, known = [], [], [b""], 0
    for first, last, hashes, lengths in word_blocks(plain, 1 << 62):
        numbers, _ = pd.factorize(hashes)
        words = [w for t in plain[first:last] for w in t.split()]
        at = np.zeros(numbers.max(initial=-1) + 1, np.int64)
        at[numbers[::-1]] = np.arange(len(numbers))[::-1]
        forms += [words[k] for k in at]
        counts = np.maximum(1, -(-np.maximum(lengths - (WINDOW - STEP), 0) // STEP))
        owner = np.repeat(np.arange(first, last), counts)
        begins = np.cumsum(lengths) - lengths
        place = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * STEP
        index = place[:, None] + np.arange(WINDOW)
        inside = index < np.repeat(lengths, counts)[:, None]
        source = np.where(inside, index + np.repeat(begins, counts)[:, None], 0)
        padded = numbers + 1 if len(numbers) else np.zeros(1, np.int64)
        windows.append(np.where(inside, padded[source], 0))
        owners.append(owner)
    joined = np.frombuffer(b" " + b" ".join(forms) + b"  ", np.uint8).astype(np.int64)
    sizes = np.fromiter(map(len, forms), np.int64, len(forms)) + 1
    # A trigram never reaches into the next word, whose place in this list says nothing.
    third = np.where(joined[1:-1] == ord(" "), ord(" "), joined[2:])
    codes = (joined[:-2] * 65_599 + joined[1:-1]) * 65_599 + third
    ends = np.cumsum(sizes)
    rows = (pd.util.hash_array(np.array(forms, dtype=object), categorize=False) % np.uint64(WORD_ROWS)).astype(np.int64)
    words = Vocabulary(rows, ((codes >> 3) ^ codes)[: ends[-1]] % TRIGRAM_ROWS, ends)
    return words, np.concatenate(windows) if windows else np.zeros((0, WINDOW), np.int64), np.concatenate(owners) if owners else np.zeros(0, np.int64)


def _parts(text: bytes) -> Iterator[bytes]:
    """A long text in parts that together have exactly its windows.

    Each part but the first starts with the words that its first window shares with the last one before.
    """
    shared, rest = WINDOW - STEP, text.translate(_PLAIN)
    most, held = PART_WINDOWS * STEP + shared, []
    while rest:
        words = rest.split(None, most - len(held))
        rest = words.pop() if len(words) > most - len(held) else b""
        yield b" ".join(held + words)
        held = words[-shared:]


def _groups(texts) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Texts, or parts of long ones, in groups of about ``GROUP_BYTES``, with the number of each one's text."""
    group, numbers, size = [], [], 0
    for number, text in enumerate(texts):
        for part in _parts(text) if len(text or b"") > GROUP_BYTES else [text]:
            group.append(part)
            numbers.append(number)
            size += len(part or b"")
            if size > GROUP_BYTES:
                yield group, np.array(numbers)
                group, numbers, size = [], [], 0
    if group:
        yield group, np.array(numbers)


class ToxicityModel:
    """Parameters of the network; about 2 MB."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        normal = lambda *shape, scale: (random.standard_normal(shape) * scale).astype(np.float32)
        self.p = {
            "words": normal(WORD_ROWS, WIDTH, scale=0.1),
            "trigrams": normal(TRIGRAM_ROWS, WIDTH, scale=0.3),
            "attend": normal(2 * HIDDEN, scale=0.3),
            "out": normal(2 * HIDDEN, scale=0.3),
            "bias": np.zeros(1, np.float32),
        }
        for way in "fb":
            self.p |= {
                f"input_{way}": normal(WIDTH, 3 * HIDDEN, scale=0.3),
                f"state_{way}": normal(HIDDEN, 3 * HIDDEN, scale=0.3),
                f"bias_{way}": np.zeros(3 * HIDDEN, np.float32),
            }

    def vectors(self, words: Vocabulary) -> np.ndarray:
        """One vector for each distinct word."""
        starts = np.r_[0, words.ends[:-1]]
        characters = np.add.reduceat(self.p["trigrams"][words.trigrams], starts, axis=0)
        return self.p["words"][words.rows] + characters / (words.ends - starts)[:, None]

    def _read(self, inputs: np.ndarray, present: np.ndarray, way: str, keep: list | None) -> np.ndarray:
        """States after each word; ``inputs`` are the projected words, ``present`` masks padding."""
        count, steps, _ = inputs.shape
        state, states = np.zeros((count, HIDDEN), np.float32), np.zeros((count, steps, HIDDEN), np.float32)
        weights = self.p[f"state_{way}"]
        for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
            x, mask = inputs[:, t], present[:, t, None]
            gates = _sigmoid(x[:, : 2 * HIDDEN] + state @ weights[:, : 2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            fresh = np.tanh(x[:, 2 * HIDDEN :] + (reset * state) @ weights[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, state, update, reset, fresh, mask))
            state = state + mask * update * (fresh - state)
            states[:, t] = state
        return states

    def forward(self, projected: dict[str, np.ndarray], windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Probability of each window; ``keep`` takes what the gradients need."""
        present = (windows > 0).astype(np.float32)
        traces = {way: [] if keep is not None else None for way in "fb"}
        states = np.concatenate([self._read(projected[way][windows], present, way, traces[way]) for way in "fb"], axis=2)
        scores = np.where(present > 0, states @ self.p["attend"], -30.0)
        share = np.exp(scores - scores.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        pooled = (share[:, :, None] * states).sum(axis=1)
        if keep is not None:
            keep.update(states=states, share=share, pooled=pooled, traces=traces, present=present)
        return _sigmoid(pooled @ self.p["out"] + self.p["bias"])

    def projected(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        return {way: vectors @ self.p[f"input_{way}"] + self.p[f"bias_{way}"] for way in "fb"}

    def window_scores(self, words: Vocabulary, windows: np.ndarray) -> np.ndarray:
        projected = self.projected(self.vectors(words))
        parts = [self.forward(projected, windows[k : k + BLOCK_WINDOWS]) for k in range(0, len(windows), BLOCK_WINDOWS)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def scores(self, texts) -> np.ndarray:
        """Highest window probability of each text (bytes or None); 0 without words."""
        out = np.zeros(len(texts))
        for parts, numbers in _groups(texts):
            words, windows, owners = read_windows(parts)
            np.maximum.at(out, numbers[owners], self.window_scores(words, windows) * (windows[:, 0] > 0))
        return out

    def gradients(self, words: Vocabulary, vectors: np.ndarray, windows: np.ndarray, labels: np.ndarray) -> dict:
        """Gradients of the mean log loss, by back-propagation through the words of each window."""
        keep: dict = {}
        error = (self.forward(self.projected(vectors), windows, keep) - labels) / len(labels)
        states, share, pooled = keep["states"], keep["share"], keep["pooled"]
        grads = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.p["out"]
        to_share = (states * to_pooled[:, None, :]).sum(axis=2)
        to_scores = share * (to_share - (share * to_share).sum(axis=1, keepdims=True)) * keep["present"]
        grads["attend"] = np.einsum("nt,nth->h", to_scores, states)
        to_states = share[:, :, None] * to_pooled[:, None, :] + to_scores[:, :, None] * self.p["attend"]
        to_vectors = np.zeros_like(vectors)
        for way, at in (("f", 0), ("b", HIDDEN)):
            weights, carried = self.p[f"state_{way}"], np.zeros((len(windows), HIDDEN), np.float32)
            to_weights, to_inputs = np.zeros_like(weights), np.zeros((*windows.shape, 3 * HIDDEN), np.float32)
            for t, state, update, reset, fresh, mask in reversed(keep["traces"][way]):
                carried = carried + to_states[:, t, at : at + HIDDEN]
                moved = carried * mask
                to_fresh = moved * update * (1 - fresh**2)
                to_reset_state = to_fresh @ weights[:, 2 * HIDDEN :].T
                to_gates = np.concatenate([moved * (fresh - state) * update * (1 - update), to_reset_state * state * reset * (1 - reset)], axis=1)
                to_inputs[:, t] = np.concatenate([to_gates, to_fresh], axis=1)
                to_weights[:, : 2 * HIDDEN] += state.T @ to_gates
                to_weights[:, 2 * HIDDEN :] += (reset * state).T @ to_fresh
                carried = carried - moved * update + to_reset_state * reset + to_gates @ weights[:, : 2 * HIDDEN].T
            flat, numbers = to_inputs.reshape(-1, 3 * HIDDEN), windows.ravel()
            grads[f"state_{way}"], grads[f"bias_{way}"] = to_weights, flat.sum(axis=0)
            grads[f"input_{way}"] = vectors[numbers].T @ flat
            to_vectors += _summed(numbers, flat @ self.p[f"input_{way}"].T, len(vectors))
        grads["words"] = _summed(words.rows, to_vectors, WORD_ROWS)
        sizes = np.diff(np.r_[0, words.ends])
        grads["trigrams"] = _summed(words.trigrams, np.repeat(to_vectors / sizes[:, None], sizes, axis=0), TRIGRAM_ROWS)
        return grads


def _part(words: Vocabulary, windows: np.ndarray) -> tuple[Vocabulary, np.ndarray]:
    """The vocabulary and windows with only the words that these windows have."""
    used, numbers = np.unique(np.r_[0, windows.ravel()], return_inverse=True)
    starts, sizes = np.r_[0, words.ends[:-1]][used], np.diff(np.r_[0, words.ends])[used]
    ends = np.cumsum(sizes)
    picked = np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1])
    return Vocabulary(words.rows[used], words.trigrams[picked], ends), numbers[1:].reshape(windows.shape)


def _telling(words: Vocabulary, windows: np.ndarray, owners: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How much more often each window's words stand in toxic texts than in others."""
    pairs = np.unique(np.stack([np.repeat(owners, WINDOW), windows.ravel()]), axis=1)
    inside = [np.bincount(pairs[1][toxic[pairs[0]] == side], minlength=len(words.rows)) for side in (0, 1)]
    odds = np.log((inside[1] + 0.5) / (toxic.sum() + 1)) - np.log((inside[0] + 0.5) / ((1 - toxic).sum() + 1))
    weight = np.where(inside[1] + inside[0] > 2, np.maximum(odds, 0), 0)
    weight[0] = 0
    return weight[windows].sum(axis=1)


def fit_texts(texts: list[bytes], toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Train on labelled texts with Adam."""
    model, random = ToxicityModel(seed), np.random.default_rng(seed)
    words, windows, owners = read_windows(texts)
    rating = _telling(words, windows, owners, toxic)
    moments, step = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.p.items()}, 0
    for _ in range(ROUNDS):
        order = np.lexsort((-rating, owners))
        place = np.arange(len(order)) - np.searchsorted(owners[order], owners[order])
        highest = order[place == 0]
        wrong = order[(place > 0) & (place < 4)]
        chosen = np.r_[highest, wrong[toxic[owners[wrong]] == 0]]
        labels = toxic[owners[chosen]].astype(np.float32)
        for _ in range(max(PASSES, -(-LEAST_STEPS * BATCH // len(chosen)))):
            mixed = random.permutation(len(chosen))
            for at in range(0, len(mixed), BATCH):
                batch, step = mixed[at : at + BATCH], step + 1
                some, numbers = _part(words, windows[chosen[batch]])
                for name, grad in model.gradients(some, model.vectors(some), numbers, labels[batch]).items():
                    mean, square = moments[name]
                    mean += 0.1 * (grad - mean)
                    square += 0.01 * (grad**2 - square)
                    model.p[name] -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
        rating = model.window_scores(words, windows)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel | None:
    """Fit on a bounded sample of labelled documents (``FIT_EACH`` of either label).

    Without any labelled text there is no model. Repeated rows are one example.
    """
    sample = labelled_sample(docs, labels, label, FIT_EACH, FIT_CHARACTERS)
    if sample.empty:
        return None
    return fit_texts(sample["text"].tolist(), sample["label"].to_numpy(np.int64))


def toxicity_score(spark: SparkSession, text: Column, model: ToxicityModel | None) -> Column:
    """Score of each text from 0 to 1, higher if toxic; null counts as empty.

    Without a model nothing is known to be toxic, and all scores are 0.
    """
    if model is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts.tolist()), dtype="float64")

    return of(text.cast("binary"))

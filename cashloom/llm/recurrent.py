"""A small two-way gated recurrent network with attention over words, trained with numpy.

A word's input is the sum of its own vector, if it was seen in training, and the mean vector
of its character trigrams, so misspelt and unseen words still say something.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cashloom.llm.hashing import LOWER, range_hashes, runs

INPUTS = 12
UNITS = 8
TRIGRAMS = 4096
WINDOW_WORDS = 32
STEP_WORDS = 24

# Words are runs of letters, digits and characters outside ASCII.
WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[0x80:] = True
for low, high in ("09", "AZ", "az"):
    WORD_BYTE[ord(low) : ord(high) + 1] = True


@dataclass
class WordTable:
    """The distinct words of a block of texts with their trigrams, and the words of each text."""

    hashes: np.ndarray
    trigrams: np.ndarray
    firsts: np.ndarray
    words: np.ndarray
    text_firsts: np.ndarray


def word_table(data: np.ndarray, offsets: np.ndarray) -> WordTable:
    """Cuts the texts that lie end to end in ``data`` between ``offsets`` into words."""
    base, lengths = int(offsets[0]), np.diff(offsets)
    # Two blanks around each text give every word a character before and after it.
    spaced = np.full(int(offsets[-1]) - base + 2 * len(lengths) + 2, ord(" "), np.uint8)
    shift = np.repeat(2 * np.arange(len(lengths)), lengths) + 1
    spaced[np.arange(len(shift)) + shift] = data[base : offsets[-1]]
    spaced = np.where(WORD_BYTE[spaced], LOWER[spaced], ord(" ")).astype(np.uint8)
    starts, ends = runs(spaced != ord(" "))
    hashes, first, inverse = np.unique(range_hashes(spaced, starts, ends), return_index=True, return_inverse=True)
    wide = spaced.astype(np.uint32)
    codes = ((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761)) >> np.uint32(20)
    sizes = (ends - starts)[first]
    firsts = np.concatenate(([0], np.cumsum(sizes)))
    flat = np.repeat(starts[first] - 1 - firsts[:-1], sizes) + np.arange(firsts[-1])
    text_starts = offsets[:-1] - base + 2 * np.arange(len(lengths))
    text_firsts = np.append(np.searchsorted(starts, text_starts), len(starts))
    return WordTable(hashes, codes[flat].astype(np.int64), firsts, inverse, text_firsts)


def joined(tables: list[WordTable]) -> WordTable:
    """One table of the texts of all ``tables`` in order; cutting a large block by slices takes less memory."""
    hashes, first, inverse = np.unique(np.concatenate([t.hashes for t in tables]), return_index=True, return_inverse=True)
    distinct, trigrams, words = (
        np.concatenate(([0], np.cumsum([len(x) for x in column])))
        for column in zip(*((t.hashes, t.trigrams, t.words) for t in tables))
    )
    sizes = np.concatenate([np.diff(t.firsts) for t in tables])[first]
    starts = np.concatenate([t.firsts[:-1] + k for t, k in zip(tables, trigrams)])[first]
    firsts = np.concatenate(([0], np.cumsum(sizes)))
    flat = np.repeat(starts - firsts[:-1], sizes) + np.arange(firsts[-1])
    return WordTable(
        hashes,
        np.concatenate([t.trigrams for t in tables])[flat],
        firsts,
        inverse[np.concatenate([t.words + k for t, k in zip(tables, distinct)])],
        np.append(np.concatenate([t.text_firsts[:-1] + k for t, k in zip(tables, words)]), words[-1]),
    )


def windows(table: WordTable) -> tuple[np.ndarray, np.ndarray]:
    """Word rows of all overlapping windows, -1 past a text's end, and the text of each window.

    Windows of ``WINDOW_WORDS`` words start every ``STEP_WORDS`` words; each text has one at least.
    """
    sizes = np.diff(table.text_firsts)
    counts = 1 + np.maximum(0, -(-(sizes - WINDOW_WORDS) // STEP_WORDS))
    text = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (table.text_firsts[text] + number * STEP_WORDS)[:, None] + np.arange(WINDOW_WORDS)
    inside = at < table.text_firsts[text + 1][:, None]
    rows = np.append(table.words, -1)[np.minimum(at, len(table.words))]
    return np.where(inside, rows, -1), text


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def sums_by_row(values: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """A table of ``count`` rows, each the sum of the ``values`` that belong to it."""
    out = np.zeros((count, values.shape[1]), values.dtype)
    if len(rows):
        order = np.argsort(rows, kind="stable")
        found, first = np.unique(rows[order], return_index=True)
        out[found] = np.add.reduceat(values[order], first)
    return out


class Network:
    """Scores windows of words; ``vocabulary`` holds the sorted hashes of the words with a vector."""

    def __init__(self, vocabulary: np.ndarray, seed: int = 5):
        random = np.random.default_rng(seed)

        def start(*shape: int, scale: float = 0.3) -> np.ndarray:
            return (random.standard_normal(shape) * scale).astype(np.float32)

        self.vocabulary = vocabulary
        self.weights = {
            "word": start(len(vocabulary) + 1, INPUTS, scale=0.1),
            "trigram": start(TRIGRAMS, INPUTS, scale=0.1),
            "attention": start(2 * UNITS, scale=0.1),
            "out": start(2 * UNITS),
            "bias": np.zeros(1, np.float32),
        }
        for side in ("forward", "backward"):
            self.weights |= {
                f"{side}_in": start(INPUTS, 3 * UNITS),
                f"{side}_hidden": start(UNITS, 3 * UNITS),
                f"{side}_bias": np.zeros(3 * UNITS, np.float32),
            }

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """The vector row of each word; unknown words share the last one."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, len(self.vocabulary))

    def inputs(self, table: WordTable, words: np.ndarray | None = None) -> np.ndarray:
        """Input vectors of the table's words."""
        if not len(table.hashes):
            return np.zeros((0, INPUTS), np.float32)
        sums = np.add.reduceat(self.weights["trigram"][table.trigrams], table.firsts[:-1])
        return self.weights["word"][self.rows(table.hashes)] + sums / np.diff(table.firsts)[:, None]

    def _run(self, side: str, inputs: np.ndarray, steps: np.ndarray, keep: list | None) -> np.ndarray:
        """Hidden states per step of one direction; a step of -1 is padding and leaves the state as it is."""
        projected = inputs @ self.weights[f"{side}_in"] + self.weights[f"{side}_bias"]
        projected = np.vstack([projected, np.zeros((1, 3 * UNITS), projected.dtype)])
        # One contiguous table and matrix for each gate.
        tables = [np.ascontiguousarray(x) for x in np.split(projected, 3, axis=1)]
        hidden = [np.ascontiguousarray(x) for x in np.split(self.weights[f"{side}_hidden"], 3, axis=1)]
        state = np.zeros((len(steps), UNITS), projected.dtype)
        states = np.zeros((WINDOW_WORDS, len(steps), UNITS), projected.dtype)
        for t in range(WINDOW_WORDS) if side == "forward" else range(WINDOW_WORDS - 1, -1, -1):
            at = np.ascontiguousarray(steps[:, t])
            update, reset, new = (table.take(at, axis=0, mode="wrap") for table in tables)
            memory = state @ hidden[2]
            update = sigmoid(update + state @ hidden[0])
            reset = sigmoid(reset + state @ hidden[1])
            new = np.tanh(new + reset * memory)
            if (at < 0).any():
                update[at < 0] = 0
            if keep is not None:
                keep.append((t, state, memory, update, reset, new))
            state = state + update * (new - state)
            states[t] = state
        return states

    def logits(self, inputs: np.ndarray, steps: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Log-odds of each window; ``steps`` holds rows of ``inputs``."""
        sides = []
        for side in ("forward", "backward"):
            keep = None if trace is None else trace.setdefault(side, [])
            sides.append(self._run(side, inputs, steps, keep))
        attention = np.split(self.weights["attention"], 2)
        scores = sides[0] @ attention[0] + sides[1] @ attention[1]
        scores[steps.T < 0] = -30
        share = np.exp(scores - scores.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.concatenate([np.einsum("tb,tbh->bh", share, states) for states in sides], axis=1)
        if trace is not None:
            trace |= {"states": np.concatenate(sides, axis=2), "share": share, "pooled": pooled}
        return pooled @ self.weights["out"] + self.weights["bias"]

    def gradients(self, table: WordTable, steps: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss of windows over the table's words."""
        used, inverse = np.unique(steps, return_inverse=True)
        padded = int(used[0] == -1)
        used, steps = used[padded:], inverse.reshape(steps.shape) - padded
        table = _only(table, used)
        inputs, trace = self.inputs(table), {}
        error = (sigmoid(self.logits(inputs, steps, trace)) - labels) / len(labels)
        states, share, pooled, w = trace["states"], trace["share"], trace["pooled"], self.weights
        out = {"bias": error.sum(keepdims=True), "out": error @ pooled}
        d_pooled = error[:, None] * w["out"]
        d_scores = share * ((states - pooled) * d_pooled).sum(axis=2)
        out["attention"] = np.einsum("tb,tbh->h", d_scores, states)
        d_states = share[:, :, None] * d_pooled + d_scores[:, :, None] * w["attention"]
        d_inputs = np.zeros_like(inputs)
        for k, side in enumerate(("forward", "backward")):
            d_steps = np.zeros((WINDOW_WORDS, len(steps), 3 * UNITS), np.float32)
            d_hidden, d_state = np.zeros_like(w[f"{side}_hidden"]), np.zeros((steps.shape[0], UNITS), np.float32)
            for t, before, memory, update, reset, new in reversed(trace[side]):
                d_state = d_state + d_states[t][:, k * UNITS : (k + 1) * UNITS]
                d_new = d_state * update * (1 - new * new)
                d_update = d_state * (new - before) * update * (1 - update)
                d_reset = d_new * memory * reset * (1 - reset)
                d_steps[t] = np.concatenate([d_update, d_reset, d_new], axis=1)
                d_h = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                d_hidden += before.T @ d_h
                d_state = d_state * (1 - update) + d_h @ w[f"{side}_hidden"].T
            d_projected = sums_by_row(d_steps.reshape(-1, 3 * UNITS), steps.T.ravel() + 1, len(inputs) + 1)[1:]
            out[f"{side}_hidden"], out[f"{side}_bias"] = d_hidden, d_projected.sum(axis=0)
            out[f"{side}_in"] = inputs.T @ d_projected
            d_inputs += d_projected @ w[f"{side}_in"].T
        out["word"] = sums_by_row(d_inputs, self.rows(table.hashes), len(w["word"]))
        sizes = np.diff(table.firsts)
        out["trigram"] = sums_by_row(np.repeat(d_inputs / sizes[:, None], sizes, axis=0), table.trigrams, TRIGRAMS)
        return out


def _only(table: WordTable, rows: np.ndarray) -> WordTable:
    sizes = np.diff(table.firsts)[rows]
    firsts = np.concatenate(([0], np.cumsum(sizes)))
    flat = np.repeat(table.firsts[rows] - firsts[:-1], sizes) + np.arange(firsts[-1])
    return WordTable(table.hashes[rows], table.trigrams[flat], firsts, table.words, table.text_firsts)


def fit(network: Network, table: WordTable, steps: np.ndarray, labels: np.ndarray, updates: int, batch: int = 256) -> None:
    """Adjusts the weights with adaptive moments over random batches, half of each label."""
    random, rate = np.random.default_rng(3), 0.01
    sides = [np.flatnonzero(labels == label) for label in (0, 1)]
    sides = [s for s in sides if len(s)]
    means = {k: np.zeros_like(v) for k, v in network.weights.items()}
    squares = {k: np.zeros_like(v) for k, v in network.weights.items()}
    for step in range(1, updates + 1):
        rows = np.concatenate([random.choice(s, batch // len(sides)) for s in sides])
        for k, g in network.gradients(table, steps[rows], labels[rows]).items():
            means[k] += 0.1 * (g - means[k])
            squares[k] += 0.001 * (g * g - squares[k])
            size = np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-8
            network.weights[k] -= (rate * means[k] / (1 - 0.9**step) / size).astype(np.float32)

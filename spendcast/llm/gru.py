"""A small bidirectional gated recurrent network over bytes, in numpy.

Texts are cut into windows of ``STEPS`` bytes. One layer reads each window
forwards, another backwards; at every byte their states together give a
probability for each class. Training follows the gradient back through time.

Arrays keep the windows last, so each step works on whole rows of memory.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEPS = 64


@dataclass
class ByteGru:
    """``inputs`` (2, 3H, 256): what each byte adds to update gate, reset gate and
    candidate, forwards and backwards; ``recurrent`` (2, 3H, H): what the state
    before adds; ``readout`` (classes, 2H) and ``bias`` (classes, 1)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, classes: int, hidden: int, seed: int) -> ByteGru:
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        return cls(draw(0.3, 2, 3 * hidden, 256), draw(hidden**-0.5, 2, 3 * hidden, hidden), draw(0.1, classes, 2 * hidden), np.zeros((classes, 1), np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.readout, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Class probabilities (steps, classes, windows) for bytes (steps, windows)."""
        return _softmax(np.matmul(self.readout, self._states(windows)) + self.bias)

    def _states(self, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte (steps, 2H, windows); ``trace`` gets what the gradient needs."""
        steps, n = windows.shape
        hidden = self.recurrent.shape[2]
        states = np.empty((steps, 2 * hidden, n), np.float32)
        for way, order in ((0, range(steps)), (1, range(steps - 1, -1, -1))):
            state, part = np.zeros((hidden, n), np.float32), slice(way * hidden, (way + 1) * hidden)
            for t in order:
                from_bytes = self.inputs[way].take(windows[t], axis=1)
                from_state = self.recurrent[way] @ state
                gates = from_bytes[: 2 * hidden]
                gates += from_state[: 2 * hidden]
                gates *= 0.5
                np.tanh(gates, out=gates)
                gates *= 0.5
                gates += 0.5  # the logistic function, by tanh
                update, reset = gates[:hidden], gates[hidden:]
                candidate = from_bytes[2 * hidden :]
                if trace is not None:
                    trace.append((way, t, state, update, reset, from_state[2 * hidden :].copy(), candidate))
                from_state[2 * hidden :] *= reset
                candidate += from_state[2 * hidden :]
                np.tanh(candidate, out=candidate)
                state = np.subtract(state, candidate, out=states[t, part])
                state *= update
                state += candidate
        return states

    def gradients(self, windows: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Weighted mean loss over all bytes and its gradient; ``labels`` by window, ``weight`` like ``windows``."""
        hidden, trace = self.recurrent.shape[2], []
        states = self._states(windows, trace)
        chance = _softmax(np.matmul(self.readout, states) + self.bias)
        total = max(float(weight.sum()), 1.0)
        columns = np.arange(windows.shape[1])
        loss = -float((np.log(chance[:, labels, columns] + 1e-9) * weight).sum()) / total
        chance[:, labels, columns] -= 1
        chance *= (weight / total)[:, None, :]
        d_inputs, d_recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        d_readout = np.matmul(chance, states.transpose(0, 2, 1)).sum(axis=0)
        d_states = np.matmul(self.readout.T, chance)
        later = None
        last_way = None
        for way, t, before, update, reset, recalled, candidate in reversed(trace):
            if way != last_way:
                later, last_way = 0.0, way
            d = d_states[t, way * hidden : (way + 1) * hidden] + later
            d_candidate = d * (1 - update) * (1 - candidate**2)
            d_update = d * (before - candidate) * update * (1 - update)
            d_reset = d_candidate * recalled * reset * (1 - reset)
            d_bytes = np.concatenate([d_update, d_reset, d_candidate])
            d_recall = np.concatenate([d_update, d_reset, d_candidate * reset])
            d_recurrent[way] += d_recall @ before.T
            later = d * update + self.recurrent[way].T @ d_recall
            hot = np.zeros((windows.shape[1], 256), np.float32)
            hot[columns, windows[t]] = 1
            d_inputs[way] += d_bytes @ hot
        return loss, [d_inputs, d_recurrent, d_readout, chance.sum(axis=(0, 2))[:, None]]


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(axis=-2, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=-2, keepdims=True)
    return scores


def train(texts: list[bytes], labels: np.ndarray, classes: int, hidden: int = 8, batches: int = 300, size: int = 256, seed: int = 7) -> ByteGru:
    """Fit a network to random windows of ``texts`` with Adam."""
    net, rng = ByteGru.new(classes, hidden, seed), np.random.default_rng(seed)
    padded = [np.frombuffer(t.ljust(STEPS, b" "), np.uint8) for t in texts]
    by_class = [np.flatnonzero(labels == c) for c in range(classes)]
    by_class = [x for x in by_class if len(x)]
    first = [np.zeros_like(p) for p in net.parameters()]
    second = [np.zeros_like(p) for p in net.parameters()]
    for step in range(1, batches + 1):
        chosen = np.array([rng.choice(by_class[k]) for k in rng.integers(0, len(by_class), size)])
        begins = [rng.integers(0, len(padded[k]) - STEPS + 1) for k in chosen]
        windows = np.stack([padded[k][b : b + STEPS] for k, b in zip(chosen, begins, strict=True)], axis=1)
        _, gradients = net.gradients(windows, labels[chosen], np.ones(windows.shape, np.float32))
        rate = 0.02 * min(1.0, 2 * (1 - step / (batches + 1)))
        norm = max(1.0, float(np.sqrt(sum((g**2).sum() for g in gradients))))
        for p, g, m, v in zip(net.parameters(), gradients, first, second, strict=True):
            m += 0.1 * (g / norm - m)
            v += 0.01 * ((g / norm) ** 2 - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def pooled(net: ByteGru, texts: list[bytes], at_once: int = 512) -> np.ndarray:
    """Mean class probabilities over all bytes of each text; a text must not be empty."""
    lengths = np.array([len(t) for t in texts])
    counts = -(-lengths // STEPS)
    ends = np.cumsum(counts)
    joined = np.frombuffer(b"".join(t.ljust(int(c) * STEPS, b" ") for t, c in zip(texts, counts, strict=True)), np.uint8).reshape(-1, STEPS)
    sums = np.empty((len(joined), len(net.bias)), np.float64)
    inside = np.full(len(joined), STEPS)
    inside[ends - 1] = lengths - (counts - 1) * STEPS
    for begin in range(0, len(joined), at_once):
        part = slice(begin, begin + at_once)
        chance = net.probabilities(np.ascontiguousarray(joined[part].T))
        for k in np.flatnonzero(inside[part] < STEPS):
            chance[inside[part][k] :, :, k] = 0
        sums[part] = chance.sum(axis=0).T
    return np.add.reduceat(sums, ends - counts, axis=0) / lengths[:, None]

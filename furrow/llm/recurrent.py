"""A bidirectional gated recurrent layer in numpy, with backpropagation through time.

Many sequences advance together, one step at a time.  The input side of the
gates is a table with a row for each distinct input (a byte, a word), so a step
only looks rows up.
"""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]


def _thirds(weights: np.ndarray) -> list[np.ndarray]:
    """The weights of the reset gate, the keep gate and the new state, each in memory of its own."""
    return [np.ascontiguousarray(x) for x in np.split(weights, 3, axis=1)]


def _gate(table: np.ndarray, index: np.ndarray, inner: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A logistic gate from halved weights, as tanh is the fastest way to it."""
    x = table.take(index, axis=0)
    x += h @ inner
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def run(table: np.ndarray, index: np.ndarray, inner: np.ndarray, mask: np.ndarray | None, back: bool, trace: list | None = None):
    """Hidden states, ``steps x sequences x size``, of one direction.

    ``index`` (steps x sequences) names rows of ``table``; ``mask`` is 0 where a
    sequence has no input.  ``trace`` collects what :func:`gradients` needs.
    """
    steps, count = index.shape
    size = inner.shape[0]
    states = np.empty((steps, count, size), np.float32)
    h = np.zeros((count, size), np.float32)
    (table_r, table_k, table_n), (inner_r, inner_k, inner_n) = _thirds(table), _thirds(inner)
    for x in (table_r, table_k, inner_r, inner_k):
        x *= 0.5
    for t in range(steps - 1, -1, -1) if back else range(steps):
        reset = _gate(table_r, index[t], inner_r, h)
        keep = _gate(table_k, index[t], inner_k, h)
        recurrent = h @ inner_n
        new = table_n.take(index[t], axis=0)
        new += reset * recurrent
        np.tanh(new, out=new)
        after = h - new
        after *= keep
        after += new
        if mask is not None:
            after *= mask[t][:, None]
        if trace is not None:
            trace.append((t, h, reset, keep, new, recurrent))
        h = states[t] = after
    return states


def gradients(index: np.ndarray, rows: int, inner: np.ndarray, mask: np.ndarray | None, trace: list, outer: np.ndarray):
    """Gradients of ``table`` and ``inner``, given those of the hidden states."""
    size = inner.shape[0]
    inputs = np.empty((*index.shape, 3 * size), np.float32)
    d_inner = np.zeros_like(inner)
    d = np.zeros(outer.shape[1:], np.float32)
    for t, h, reset, keep, new, recurrent in reversed(trace):
        d = d + outer[t]
        if mask is not None:
            d = d * mask[t][:, None]
        d_new = d * (1 - keep) * (1 - new * new)
        d_keep = d * (h - new) * keep * (1 - keep)
        d_reset = d_new * recurrent * reset * (1 - reset)
        inputs[t] = np.concatenate([d_reset, d_keep, d_new], axis=1)
        y = np.concatenate([d_reset, d_keep, d_new * reset], axis=1)
        d_inner += h.T @ y
        d = d * keep + y @ inner.T
    return sum_by(index.reshape(-1), inputs.reshape(-1, 3 * size), rows), d_inner


def sum_by(index: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """Sums of the rows of ``values`` that share an index."""
    total = np.zeros((rows, values.shape[1]), np.float32)
    if len(index):
        order = np.argsort(index, kind="stable")
        first = np.flatnonzero(np.diff(index[order], prepend=-1))
        total[index[order][first]] = np.add.reduceat(values[order], first, axis=0)
    return total


class Adam:
    """Adaptive moment estimation over named parameters."""

    def __init__(self, parameters: Parameters, rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, slopes: Parameters) -> None:
        self.steps += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for k, slope in slopes.items():
            self.mean[k] += 0.1 * (slope - self.mean[k])
            self.square[k] += 0.001 * (slope * slope - self.square[k])
            self.parameters[k] -= (scale * self.mean[k] / (np.sqrt(self.square[k]) + 1e-7)).astype(np.float32)

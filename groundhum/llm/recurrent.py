"""A gated recurrent network over small integers ("units"), in NumPy.

The next unit is predicted in two steps: its class, then its slot in the class.
The state is carried from window to window; it starts from zero after ``stop``,
the unit that ends a document, so documents do not influence each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

HIDDEN, CLASSES, SLOTS = 32, 32, 16
UNITS = CLASSES * SLOTS
Weights = dict[str, np.ndarray]


def start_weights(counts: np.ndarray, seed: int = 1) -> Weights:
    """Weights that predict each unit with its share of ``counts``, whatever came before."""
    rng = np.random.default_rng(seed)
    per_slot = (counts + 0.5).reshape(CLASSES, SLOTS)
    small = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
    zero = lambda *shape: np.zeros(shape, np.float32)
    return {"input_gates": small(UNITS, 2 * HIDDEN), "input_new": small(UNITS, HIDDEN),
            "state_gates": 2 * small(HIDDEN, 2 * HIDDEN), "state_new": 2 * small(HIDDEN, HIDDEN),
            "to_class": zero(HIDDEN, CLASSES), "class_bias": np.log(per_slot.sum(1) / per_slot.sum()).astype(np.float32),
            "to_slot": zero(CLASSES, HIDDEN, SLOTS),
            "slot_bias": np.log(per_slot / per_slot.sum(1, keepdims=True)).astype(np.float32)}


def run_window(w: Weights, inputs: np.ndarray, state: np.ndarray, stop: int, steps: list | None = None) -> np.ndarray:
    """States after each step of ``inputs`` (steps, streams); ``steps`` collects what going back needs."""
    states = np.empty((*inputs.shape, HIDDEN), w["state_new"].dtype)
    h = state
    for t, x in enumerate(inputs):
        goes_on = (x != stop)[:, None]
        before = h * goes_on
        gates = before @ w["state_gates"]
        gates += w["input_gates"][x]
        gates *= 0.5  # the logistic function, by way of tanh
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        held = before @ w["state_new"]
        new = reset * held
        new += w["input_new"][x]
        np.tanh(new, out=new)
        h = states[t]
        np.subtract(before, new, out=h)
        h *= keep
        h += new
        if steps is not None:
            steps.append((goes_on, before, keep, reset, new, held))
    return states


def _exponentials(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """exp of logits and the sums by row; states lie within 1, so logits stay far below the limit."""
    np.minimum(x, 80, out=x)
    e = np.exp(x)
    return e, e @ np.ones(x.shape[1], x.dtype)


def by_class(targets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each class among the target units, with the positions of its targets."""
    classes = (targets // SLOTS).astype(np.int16)
    order = np.argsort(classes, kind="stable")
    borders = np.searchsorted(classes[order], np.arange(CLASSES + 1))
    for c in range(CLASSES):
        if borders[c] < borders[c + 1]:
            yield c, order[borders[c]: borders[c + 1]]


def log_probabilities(w: Weights, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural logarithm of each target unit's probability in its state."""
    x = states @ w["to_class"]
    x += w["class_bias"]
    _, total = _exponentials(x)
    out = x[np.arange(len(x)), targets // SLOTS] - np.log(total)
    for c, at in by_class(targets):
        x = states[at] @ w["to_slot"][c]
        x += w["slot_bias"][c]
        _, total = _exponentials(x)
        out[at] += x[np.arange(len(at)), targets[at] % SLOTS] - np.log(total)
    return out


def _loss(states: np.ndarray, weights: np.ndarray, bias: np.ndarray, wanted: np.ndarray
          ) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Loss of one softmax, and its slopes by weights, bias and states."""
    x, at = states @ weights + bias, np.arange(len(wanted))
    wrong, total = _exponentials(x)
    loss = np.log(total).sum() - x[at, wanted].sum()
    wrong /= total[:, None]
    wrong[at, wanted] -= 1
    return float(loss), states.T @ wrong, np.ones(len(wrong), x.dtype) @ wrong, wrong @ weights.T


def gradients(w: Weights, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray, stop: int
              ) -> tuple[float, Weights, np.ndarray]:
    """Mean loss of a window, its gradients and the last state; errors do not go back beyond the window."""
    steps: list[tuple] = []
    states = run_window(w, inputs, state, stop, steps)
    flat, wanted = states.reshape(-1, HIDDEN), targets.ravel()
    g = {name: np.zeros_like(value) for name, value in w.items()}
    loss, g["to_class"], g["class_bias"], back = _loss(flat, w["to_class"], w["class_bias"], wanted // SLOTS)
    for c, at in by_class(wanted):
        more, g["to_slot"][c], g["slot_bias"][c], slope = _loss(flat[at], w["to_slot"][c], w["slot_bias"][c], wanted[at] % SLOTS)
        loss += more
        back[at] += slope
    back = back.reshape(states.shape)
    to_gates = np.empty((*inputs.shape, 2 * HIDDEN), back.dtype)
    to_new = np.empty((*inputs.shape, HIDDEN), back.dtype)
    to_held = np.empty_like(to_new)
    later = np.zeros_like(state)
    for t in range(len(inputs) - 1, -1, -1):
        goes_on, before, keep, reset, new, held = steps[t]
        later += back[t]
        np.multiply(later * (1 - keep), 1 - new * new, out=to_new[t])
        to_gates[t, :, :HIDDEN] = later * (before - new) * keep * (1 - keep)
        np.multiply(to_new[t], reset, out=to_held[t])
        to_gates[t, :, HIDDEN:] = to_held[t] * held * (1 - reset)
        later *= keep
        later += to_gates[t] @ w["state_gates"].T
        later += to_held[t] @ w["state_new"].T
        later *= goes_on
    before = np.concatenate([s[1] for s in steps])
    to_gates, to_new = to_gates.reshape(-1, 2 * HIDDEN), to_new.reshape(-1, HIDDEN)
    g["state_gates"], g["state_new"] = before.T @ to_gates, before.T @ to_held.reshape(-1, HIDDEN)
    order = np.argsort(inputs.ravel(), kind="stable")
    seen, first = np.unique(inputs.ravel()[order], return_index=True)
    g["input_gates"][seen] = np.add.reduceat(to_gates[order], first)
    g["input_new"][seen] = np.add.reduceat(to_new[order], first)
    return loss / len(wanted), {name: value / len(wanted) for name, value in g.items()}, states[-1]


class Trainer:
    """Adam steps over windows of parallel streams, cut from one long sequence of documents."""

    def __init__(self, weights: Weights, stop: int, rate: float, streams: int = 256, steps: int = 16):
        self.w = {name: value.copy() for name, value in weights.items()}
        self.mean = {name: np.zeros_like(value) for name, value in weights.items()}
        self.square = {name: np.zeros_like(value) for name, value in weights.items()}
        self.stop, self.rate, self.streams, self.steps, self.done = stop, rate, streams, steps, 0

    def learn(self, sequence: np.ndarray) -> np.ndarray:
        """One pass over ``sequence``, whose documents each end in ``stop``; returns the end that fills no stream."""
        streams = max(1, min(self.streams, len(sequence) // self.steps))
        length = len(sequence) // streams
        if not length:
            return sequence
        before = np.concatenate(([self.stop], sequence[:-1]))
        cut = lambda x: np.ascontiguousarray(x[: streams * length].reshape(streams, length).T)
        inputs, targets = cut(before), cut(sequence)
        state = np.zeros((streams, HIDDEN), np.float32)
        for t in range(0, length, self.steps):
            _, g, state = gradients(self.w, inputs[t: t + self.steps], targets[t: t + self.steps], state, self.stop)
            self.done += 1
            for name, value in g.items():
                self.mean[name] += 0.1 * (value - self.mean[name])
                self.square[name] += 0.01 * (value * value - self.square[name])
                size = np.sqrt(self.square[name] / (1 - 0.99**self.done)) + 1e-5
                self.w[name] -= self.rate * self.mean[name] / (1 - 0.9**self.done) / size
        return sequence[streams * length:]


def score_documents(w: Weights, units: np.ndarray, firsts: np.ndarray, stop: int, together: int = 512, steps: int = 32
                    ) -> np.ndarray:
    """Natural log-likelihood of each document; ``firsts`` counts the units before each one.

    Documents of similar length run side by side, each from its first unit to its last.
    """
    lengths = np.diff(firsts)
    total = np.zeros(len(lengths))
    order = np.argsort(-lengths, kind="stable")
    for i in range(0, len(order), together):
        docs = order[i: i + together]
        state = np.zeros((len(docs), HIDDEN), np.float32)
        for t in range(0, int(lengths[docs[0]]), steps):
            docs = docs[lengths[docs] > t]
            last = np.minimum(t + steps, lengths[docs])
            at = firsts[docs] + np.arange(t, t + steps)[:, None]
            inside = np.arange(t, t + steps)[:, None] < last
            targets = units[np.where(inside, at, 0)]
            inputs = np.where(inside & (at > firsts[docs]), units[np.maximum(np.where(inside, at, 0) - 1, 0)], stop)
            states = run_window(w, inputs, state[: len(docs)], stop)
            state = states[-1]
            logs = log_probabilities(w, states[inside], targets[inside])
            total[docs] += np.bincount(np.nonzero(inside)[1], logs, len(docs))
    return total

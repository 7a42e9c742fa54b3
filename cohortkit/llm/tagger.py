"""A character tagger in numpy: bidirectional LSTM with a linear-chain CRF on top.

Texts are given as arrays of character classes, [sequence, place]. Training
maximises the likelihood of the tags; decoding finds the best tag sequence.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _top(x: np.ndarray, axis: int) -> np.ndarray:
    """log(sum(exp(x))) along an axis."""
    high = x.max(axis, keepdims=True)
    return np.log(np.exp(x - high).sum(axis)) + high.squeeze(axis)


class Tagger:
    def __init__(self, classes: int, tags: int, hidden: int = 16, seed: int = 7):
        r = np.random.default_rng(seed)
        draw = lambda *shape: (r.standard_normal(shape) * shape[0] ** -0.5).astype(np.float32)
        self.hidden = hidden
        # For each direction, the gates of a character class and of the state before.
        self.weights = {f"{k}{d}": draw(n, 4 * hidden) for d in "lr" for k, n in (("in", classes), ("back", hidden))}
        for d in "lr":
            self.weights[f"in{d}"][:, hidden : 2 * hidden] += 1  # remember at first
        self.weights |= {"out": draw(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "next": np.zeros((tags, tags), np.float32)}

    def _run(self, x: np.ndarray, d: str, steps: list | None = None) -> np.ndarray:
        n, h = self.hidden, np.zeros((len(x), self.hidden), np.float32)
        c, out = h, np.empty((*x.shape, self.hidden), np.float32)
        for t in range(x.shape[1]) if d == "l" else reversed(range(x.shape[1])):
            z = self.weights[f"in{d}"][x[:, t]] + h @ self.weights[f"back{d}"]
            gates, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            before, past = h, c
            c = gates[:, n : 2 * n] * past + gates[:, :n] * new
            squashed = np.tanh(c)
            h = out[:, t] = gates[:, 2 * n :] * squashed
            if steps is not None:
                steps.append((t, gates, new, before, past, squashed))
        return out

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Scores of each tag at each place."""
        return np.concatenate([self._run(x, "l"), self._run(x, "r")], 2) @ self.weights["out"] + self.weights["bias"]

    def _learn_run(self, x: np.ndarray, d: str, steps: list, grad: np.ndarray, into: dict) -> None:
        n, back = self.hidden, self.weights[f"back{d}"]
        dh = dc = np.zeros((len(x), n), np.float32)
        one = np.eye(len(into[f"in{d}"]), dtype=np.float32)
        for t, gates, new, before, past, squashed in reversed(steps):
            dh = dh + grad[:, t]
            keep_in, forget, show = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            dc = dc + dh * show * (1 - squashed**2)
            dz = np.concatenate([dc * new, dc * past, dh * squashed], 1) * gates * (1 - gates)
            dz = np.concatenate([dz, dc * keep_in * (1 - new**2)], 1)
            into[f"in{d}"] += one[x[:, t]].T @ dz
            into[f"back{d}"] += before.T @ dz
            dh, dc = dz @ back.T, dc * forget

    def gradient(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of tags ``y``, and its gradient."""
        w, rows = self.weights, np.arange(len(x))
        left, right = [], []
        both = np.concatenate([self._run(x, "l", left), self._run(x, "r", right)], 2)
        s, length = both @ w["out"] + w["bias"], x.shape[1]
        ahead, behind = np.empty_like(s), np.zeros_like(s)
        ahead[:, 0] = s[:, 0]
        for t in range(1, length):
            ahead[:, t] = s[:, t] + _top(ahead[:, t - 1, :, None] + w["next"], 1)
        for t in range(length - 2, -1, -1):
            behind[:, t] = _top(w["next"] + (s[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = _top(ahead[:, -1], 1)
        ds = np.exp(ahead + behind - total[:, None, None])
        pairs = np.exp(ahead[:, :-1, :, None] + w["next"] + (s + behind)[:, 1:, None, :] - total[:, None, None, None]).sum((0, 1))
        np.subtract.at(pairs, (y[:, :-1], y[:, 1:]), 1)
        loss = total.sum() - sum(s[rows, t, y[:, t]].sum() for t in range(length)) - w["next"][y[:, :-1], y[:, 1:]].sum()
        for t in range(length):
            ds[rows, t, y[:, t]] -= 1
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["next"], grads["bias"] = pairs, ds.sum((0, 1))
        grads["out"] = np.tensordot(both, ds, ((0, 1), (0, 1)))
        dboth = ds @ w["out"].T
        self._learn_run(x, "l", left, dboth[:, :, : self.hidden], grads)
        self._learn_run(x, "r", right, dboth[:, :, self.hidden :], grads)
        return float(loss / len(x)), {k: v / len(x) for k, v in grads.items()}

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = 600, batch: int = 64, rate: float = 0.015, seed: int = 7) -> float:
        """Fit by Adam, in passes that make about ``steps`` steps; returns the last pass's mean loss."""
        r, step, loss = np.random.default_rng(seed), 0, 0.0
        passes = max(1, round(steps / max(1, len(x) // batch)))
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for done in range(passes):
            losses = []
            for rows in np.array_split(r.permutation(len(x)), max(1, len(x) // batch)):
                loss, grads = self.gradient(x[rows], y[rows])
                losses.append(loss)
                step += 1
                for k, g in grads.items():
                    g = np.clip(g, -5, 5)
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    slow = rate * (1 - 0.9 * done / passes)
                    self.weights[k] -= (slow * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
            loss = float(np.mean(losses))
        return loss

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tag sequence for each row."""
        s, length = self.scores(x), x.shape[1]
        best, came = s[:, 0], np.zeros(s.shape, np.int8)
        for t in range(1, length):
            ways = best[:, :, None] + self.weights["next"]
            came[:, t] = ways.argmax(1)
            best = ways.max(1) + s[:, t]
        out, rows = np.empty(x.shape, np.int64), np.arange(len(x))
        out[:, -1] = best.argmax(1)
        for t in range(length - 1, 0, -1):
            out[:, t - 1] = came[rows, t, out[:, t]]
        return out

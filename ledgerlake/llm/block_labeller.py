"""A bidirectional LSTM in numpy that labels each element of a sequence with a probability."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _pad(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences as (time, sequence, feature), and which places are filled."""
    times = max(len(s) for s in sequences)
    x = np.zeros((times, len(sequences), sequences[0].shape[1]), np.float32)
    filled = np.zeros((times, len(sequences), 1), np.float32)
    for i, s in enumerate(sequences):
        x[: len(s), i], filled[: len(s), i] = s, 1
    return x, filled


class BlockLabeller:
    """One LSTM reads the sequence forwards, one backwards; both states together give each label."""

    def __init__(self, n_features: int, hidden: int = 20, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.params = {"out": rng.normal(0, 0.1, (2 * hidden, 1)), "bias": np.zeros(1)}
        for way in ("forward", "backward"):
            self.params[f"{way}_in"] = rng.normal(0, 0.15, (n_features, 4 * hidden))
            self.params[f"{way}_state"] = rng.normal(0, 0.15, (hidden, 4 * hidden))
            self.params[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)  # input, forget, output, new value
        self.params = {k: v.astype(np.float32) for k, v in self.params.items()}

    def _read(self, way: str, x: np.ndarray, filled: np.ndarray, learning: bool = True) -> tuple[np.ndarray, list]:
        """States after each step, and all that learning needs of it; empty places leave the state as it is."""
        n = self.hidden
        gates_in = x @ self.params[f"{way}_in"] + self.params[f"{way}_bias"]
        h = c = np.zeros((x.shape[1], n), np.float32)
        states, steps = np.zeros((*x.shape[:2], n), np.float32), []
        for t in range(len(x)) if way == "forward" else range(len(x) - 1, -1, -1):
            z = gates_in[t] + h @ self.params[f"{way}_state"]
            gate, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            i, f, o = gate[:, :n], gate[:, n : 2 * n], gate[:, 2 * n :]
            cell = f * c + i * new
            squashed = np.tanh(cell)
            if learning:
                steps.append((t, h, c, i, f, o, new, squashed))
            h = filled[t] * o * squashed + (1 - filled[t]) * h
            c = filled[t] * cell + (1 - filled[t]) * c
            states[t] = h
        return states, steps

    def _learn(self, way: str, x: np.ndarray, filled: np.ndarray, steps: list, d_states: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients by back-propagation through time."""
        d_gates = np.zeros((*x.shape[:2], 4 * self.hidden), np.float32)
        d_weights = np.zeros_like(self.params[f"{way}_state"])
        dh = dc = np.zeros((x.shape[1], self.hidden), np.float32)
        for t, h, c, i, f, o, new, squashed in reversed(steps):
            dh = dh + d_states[t]
            d_new_h, d_cell = filled[t] * dh, filled[t] * dc
            d_cell = d_cell + d_new_h * o * (1 - squashed**2)
            d_gates[t] = np.concatenate([d_cell * new * i * (1 - i), d_cell * c * f * (1 - f),
                                         d_new_h * squashed * o * (1 - o), d_cell * i * (1 - new**2)], axis=1)
            d_weights += h.T @ d_gates[t]
            dh = (1 - filled[t]) * dh + d_gates[t] @ self.params[f"{way}_state"].T
            dc = (1 - filled[t]) * dc + d_cell * f
        return {f"{way}_in": np.tensordot(x, d_gates, ([0, 1], [0, 1])), f"{way}_state": d_weights,
                f"{way}_bias": d_gates.sum(axis=(0, 1))}

    def gradients(self, sequences: list[np.ndarray], labels: list[np.ndarray]) -> tuple[float, dict[str, np.ndarray]]:
        """Mean log loss over all elements and its gradient by each parameter."""
        x, filled = _pad(sequences)
        y, _ = _pad([label[:, None] for label in labels])
        ahead, steps_ahead = self._read("forward", x, filled)
        back, steps_back = self._read("backward", x, filled)
        both = np.concatenate([ahead, back], axis=2)
        p = _sigmoid(both @ self.params["out"] + self.params["bias"])
        loss = -(filled * (y * np.log(p + 1e-7) + (1 - y) * np.log(1 - p + 1e-7))).sum() / filled.sum()
        d = filled * (p - y) / filled.sum()
        d_both = d @ self.params["out"].T
        return float(loss), {
            "out": np.tensordot(both, d, ([0, 1], [0, 1])), "bias": d.sum(axis=(0, 1)),
            **self._learn("forward", x, filled, steps_ahead, d_both[:, :, : self.hidden]),
            **self._learn("backward", x, filled, steps_back, d_both[:, :, self.hidden :]),
        }

    def fit(self, sequences: list[np.ndarray], labels: list[np.ndarray], epochs: int, batch: int = 32, rate: float = 0.01) -> None:
        """Adam over shuffled batches."""
        rng = np.random.default_rng(5)
        mean = {k: np.zeros_like(v) for k, v in self.params.items()}
        square = {k: np.zeros_like(v) for k, v in self.params.items()}
        step, total = 0, epochs * -(-len(sequences) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(sequences))
            for at in range(0, len(order), batch):
                chosen, step = order[at : at + batch], step + 1
                _, grads = self.gradients([sequences[i] for i in chosen], [labels[i] for i in chosen])
                for k, g in grads.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    move = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
                    self.params[k] -= np.float32(rate * (1 - 0.9 * step / total)) * move.astype(np.float32)

    def predict(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The probability of each element."""
        x, filled = _pad(sequences)
        both = np.concatenate([self._read(way, x, filled, learning=False)[0] for way in ("forward", "backward")], axis=2)
        p = _sigmoid(both @ self.params["out"] + self.params["bias"])
        return [p[: len(s), i, 0] for i, s in enumerate(sequences)]

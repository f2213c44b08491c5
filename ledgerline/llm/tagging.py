"""A character tagger in numpy: a bidirectional LSTM with a conditional random field on top."""

from __future__ import annotations

import numpy as np

#: Codes of characters: 0 pads, 1 is any other letter, 2 any other sign, then ASCII.
CODES = 3 + 128


def encode(text: str) -> np.ndarray:
    return np.array([3 + ord(c) if c < "\x80" else 1 if c.isalpha() else 2 for c in text], np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Tagger:
    """Scores each character's tag from both sides, and each step from one tag to the next.

    Weights by name: ``input`` (direction, code, gate) and ``state`` (direction, hidden, gate) of
    the LSTM, ``out`` from both directions and a bias to tags, ``steps`` from tag to tag. Gates
    are input, forget and output gate, then the new value.
    """

    def __init__(self, tags: int, hidden: int = 24, seed: int = 0):
        random = np.random.default_rng(seed)
        self.tags, self.hidden = tags, hidden
        self.weights = {
            "input": random.normal(0, 0.3, (2, CODES, 4 * hidden)),
            "state": random.normal(0, 1 / np.sqrt(hidden), (2, hidden, 4 * hidden)),
            "out": random.normal(0, 0.1, (2 * hidden + 1, tags)),
            "steps": np.zeros((tags, tags)),
        }
        self.weights["input"][:, :, hidden:2 * hidden] += 1  # remember at first

    def _run(self, codes: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """Both directions' states for windows of codes (window, place), and what backward needs."""
        both, h = np.stack([codes, codes[:, ::-1]]), self.hidden
        state = cell = np.zeros((2, len(codes), h))
        sides, kept, states = np.arange(2)[:, None], [], []
        for t in range(codes.shape[1]):
            gates = self.weights["input"][sides, both[:, :, t]] + state @ self.weights["state"]
            opened, value = _sigmoid(gates[..., :3 * h]), np.tanh(gates[..., 3 * h:])
            before, last = cell, state
            cell = opened[..., h:2 * h] * cell + opened[..., :h] * value
            bent = np.tanh(cell)
            state = opened[..., 2 * h:] * bent
            kept.append((both[:, :, t], last, before, opened, value, bent))
            states.append(state)
        seen = np.stack(states, 2)  # direction, window, place, hidden
        ones = np.ones((*codes.shape, 1))
        return np.concatenate([seen[0], seen[1][:, ::-1], ones], 2), kept

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        return self._run(codes)[0] @ self.weights["out"]

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags per window, and its gradients."""
        n, length = codes.shape
        seen, kept = self._run(codes)
        scores = seen @ self.weights["out"]
        top = scores.max(2, keepdims=True)
        local, steps = np.exp(scores - top), np.exp(self.weights["steps"])
        # Forward and backward sums, scaled to 1 at each place.
        ahead, scale, back = np.empty_like(local), np.empty((length, n, 1)), np.ones_like(local)
        for t in range(length):
            now = local[:, t] * (ahead[:, t - 1] @ steps if t else 1)
            scale[t] = now.sum(1, keepdims=True)
            ahead[:, t] = now / scale[t]
        for t in range(length - 1, 0, -1):
            back[:, t - 1] = (local[:, t] * back[:, t]) @ steps.T / scale[t]
        expected = np.einsum("nti,ntj->ij", ahead[:, :-1], local[:, 1:] * back[:, 1:] / scale[1:].transpose(1, 0, 2)) * steps
        rows, places = np.arange(n)[:, None], np.arange(length)
        right = scores[rows, places, tags].sum() + self.weights["steps"][tags[:, :-1], tags[:, 1:]].sum()
        loss = (np.log(scale).sum() + top.sum() - right) / n
        slope = ahead * back
        slope[rows, places, tags] -= 1
        slope /= n
        np.add.at(expected, (tags[:, :-1], tags[:, 1:]), -1)
        found = {"steps": expected / n, "out": np.einsum("nth,ntk->hk", seen, slope),
                 "input": np.zeros_like(self.weights["input"]), "state": np.zeros_like(self.weights["state"])}
        into, h = slope @ self.weights["out"][:-1].T, self.hidden
        into = np.stack([into[..., :h], into[:, ::-1, h:]])
        d_state = d_cell = np.zeros((2, n, h))
        for t in range(length - 1, -1, -1):
            code, last, before, opened, value, bent = kept[t]
            d_state = d_state + into[:, :, t]
            d_cell = d_cell + d_state * opened[..., 2 * h:] * (1 - bent ** 2)
            d_open = np.concatenate([d_cell * value, d_cell * before, d_state * bent], 2)
            gates = np.concatenate([d_open * opened * (1 - opened),
                                    d_cell * opened[..., :h] * (1 - value ** 2)], 2)
            np.add.at(found["input"], (np.arange(2)[:, None], code), gates)
            found["state"] += last.transpose(0, 2, 1) @ gates
            d_state, d_cell = gates @ self.weights["state"].transpose(0, 2, 1), d_cell * opened[..., h:2 * h]
        return loss, found

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 500, batch: int = 32,
            rate: float = 0.01, seed: int = 0) -> None:
        """Adam over shuffled windows, ``steps`` batches in all; the step size falls to zero."""
        random, order = np.random.default_rng(seed), np.empty(0, np.int64)
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for t in range(1, steps + 1):
            if len(order) < batch:
                order = np.concatenate([order, random.permutation(len(codes))])
            some, order = order[:batch], order[batch:]
            for name, g in self.gradients(codes[some], tags[some])[1].items():
                g = np.clip(g, -1, 1)
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.001 * (g * g - square[name])
                step = mean[name] / (1 - 0.9 ** t) / (np.sqrt(square[name] / (1 - 0.999 ** t)) + 1e-8)
                self.weights[name] -= rate * (1 - (t - 1) / steps) * step

    def best_path(self, scores: np.ndarray) -> list[int]:
        """The most likely tags for one sequence of emission scores (place, tag)."""
        steps, total, came = self.weights["steps"], scores[0], []
        for now in scores[1:]:
            ways = total[:, None] + steps
            came.append(ways.argmax(0))
            total = ways.max(0) + now
        path = [int(total.argmax())]
        for best in reversed(came):
            path.append(int(best[path[-1]]))
        return path[::-1]

"""A character tagger in numpy: a bidirectional LSTM under a linear-chain CRF."""

from __future__ import annotations

import numpy as np

EMBEDDED, HIDDEN = 12, 20


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _total(x: np.ndarray, axis: int) -> np.ndarray:
    """log of the sum of exp(x)."""
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


class Tagger:
    """Tags sequences of equal length: arrays (sequence, place) of symbols to arrays of tags."""

    def __init__(self, symbols: int, tags: int, seed: int = 5):
        draw = np.random.default_rng(seed)
        new = lambda *shape: draw.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.weights = {"embed": new(symbols, EMBEDDED) * np.sqrt(symbols) * 0.3, "out": new(2 * HIDDEN, tags), "bias": np.zeros(tags), "move": np.zeros((tags, tags))}
        for side in ("right", "left"):
            self.weights[side] = new(EMBEDDED + HIDDEN, 4 * HIDDEN)
            self.weights[side + "_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)  # gates: in, keep, out, new

    def _run(self, inputs: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states (place, sequence, unit) and what the way back needs."""
        n = inputs.shape[1]
        state = cell = np.zeros((n, HIDDEN))
        states, steps = np.empty((len(inputs), n, HIDDEN)), []
        for t, x in enumerate(inputs):
            joined = np.concatenate((x, state), 1)
            raw = joined @ self.weights[side] + self.weights[side + "_bias"]
            gates, fresh = _sigmoid(raw[:, : 3 * HIDDEN]), np.tanh(raw[:, 3 * HIDDEN :])
            enter, keep, leave = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            before, cell = cell, keep * cell + enter * fresh
            shown = np.tanh(cell)
            state = leave * shown
            steps.append((joined, enter, keep, leave, fresh, before, shown))
            states[t] = state
        return states, steps

    def _back(self, error: np.ndarray, steps: list, side: str, slopes: dict) -> np.ndarray:
        """Add the slopes of one direction; returns the error of its inputs."""
        weight, inputs = self.weights[side], np.empty((*error.shape[:2], EMBEDDED))
        d_state = d_cell = np.zeros(error.shape[1:])
        for t in reversed(range(len(steps))):
            joined, enter, keep, leave, fresh, before, shown = steps[t]
            d_state = d_state + error[t]
            d_cell = d_cell + d_state * leave * (1 - shown**2)
            raw = np.concatenate((d_cell * fresh * enter * (1 - enter), d_cell * before * keep * (1 - keep),
                                  d_state * shown * leave * (1 - leave), d_cell * enter * (1 - fresh**2)), 1)
            slopes[side] += joined.T @ raw
            slopes[side + "_bias"] += raw.sum(0)
            d_joined = raw @ weight.T
            inputs[t], d_state, d_cell = d_joined[:, :EMBEDDED], d_joined[:, EMBEDDED:], d_cell * keep
        return inputs

    def _scores(self, symbols: np.ndarray) -> tuple:
        inputs = self.weights["embed"][symbols.T]
        right, r_steps = self._run(inputs, "right")
        left, l_steps = self._run(inputs[::-1], "left")
        states = np.concatenate((right, left[::-1]), 2)
        return states @ self.weights["out"] + self.weights["bias"], states, r_steps, l_steps

    def _slopes(self, symbols: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean negative log likelihood."""
        scores, states, r_steps, l_steps = self._scores(symbols)
        move, length = self.weights["move"], len(scores)
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = scores[t] + _total(ahead[t - 1][:, :, None] + move, 1)
        for t in reversed(range(length - 1)):
            behind[t] = _total(move + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        whole = _total(ahead[-1], 1)
        n, known = symbols.shape[0], tags.T
        slopes = {k: np.zeros_like(v) for k, v in self.weights.items()}
        pairs = np.exp(ahead[:-1, :, :, None] + move + (scores + behind)[1:, :, None, :] - whole[:, None, None])
        slopes["move"] = pairs.sum((0, 1))
        np.add.at(slopes["move"], (known[:-1], known[1:]), -1)
        error = np.exp(ahead + behind - whole[:, None])
        error[np.arange(length)[:, None], np.arange(n), known] -= 1
        slopes["out"] = np.tensordot(states, error, ((0, 1), (0, 1)))
        slopes["bias"] = error.sum((0, 1))
        d_states = error @ self.weights["out"].T
        inputs = self._back(d_states[:, :, :HIDDEN], r_steps, "right", slopes)
        inputs += self._back(d_states[::-1, :, HIDDEN:], l_steps, "left", slopes)[::-1]
        np.add.at(slopes["embed"], symbols.T, inputs)
        return {k: v / n for k, v in slopes.items()}

    def train(self, symbols: np.ndarray, tags: np.ndarray, steps: int, batch: int = 256, rate: float = 0.03, blank: float = 0.05, seed: int = 9) -> None:
        """Adam steps; a share ``blank`` of the symbols is hidden (0) each time, so that no single one decides."""
        draw, step = np.random.default_rng(seed), 0
        mean, spread = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        while step < steps:
            order = draw.permutation(len(symbols))
            for part in np.array_split(order, max(1, len(order) // batch)):
                step += 1
                shown = np.where(draw.random(symbols[part].shape) < blank, 0, symbols[part])
                for k, slope in self._slopes(shown, tags[part]).items():
                    slope = np.clip(slope, -5, 5)
                    mean[k] += 0.1 * (slope - mean[k])
                    spread[k] += 0.01 * (slope**2 - spread[k])
                    self.weights[k] -= rate * mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """The likeliest tags of each sequence as a whole."""
        if not len(symbols):
            return np.zeros_like(symbols)
        scores, move = self._scores(symbols)[0], self.weights["move"]
        best, came = scores[0], []
        for now in scores[1:]:
            ways = best[:, :, None] + move
            came.append(ways.argmax(1))
            best = ways.max(1) + now
        tags = [best.argmax(1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(symbols)), tags[-1]])
        return np.stack(tags[::-1], 1)

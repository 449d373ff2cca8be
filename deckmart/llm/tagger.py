"""A small character tagger: bidirectional LSTM with CRF transitions, in numpy.

Texts are cut into windows of equal length.  Training minimises the CRF's negative
log-likelihood with Adam over mini-batches; tagging decodes every window with Viterbi.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SIGNS = " .,:;@+-_()/\\'\"=#%&*!?<>[]{}|\n\t"
#: Number of character classes: padding, digit, lower, upper, other, and single signs.
CLASSES = 5 + len(_SIGNS)


def char_classes(text: str) -> np.ndarray:
    """The class of each character; all digits share one, so values are never learned."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = np.full(len(points), 4, np.int8)
    classes[(points >= 48) & (points <= 57)] = 1
    classes[(points >= 97) & (points <= 122)] = 2
    classes[(points >= 65) & (points <= 90)] = 3
    for k, sign in enumerate(_SIGNS):
        classes[points == ord(sign)] = 5 + k
    return classes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


@dataclass
class CharTagger:
    """Parameters by name; ``f`` and ``b`` are the forward and backward LSTM."""

    weights: dict[str, np.ndarray]
    tags: int

    @classmethod
    def create(cls, tags: int, hidden: int = 16, seed: int = 3) -> CharTagger:
        rng = np.random.default_rng(seed)
        made = {"out": rng.normal(0, 0.2, (2 * hidden, tags)), "bias": np.zeros(tags),
                "move": np.zeros((tags, tags))}
        for side in "fb":
            made[f"{side}x"] = rng.normal(0, 0.3, (CLASSES, 4 * hidden))
            made[f"{side}h"] = rng.normal(0, 0.2, (hidden, 4 * hidden))
            made[f"{side}x"][:, hidden:2 * hidden] += 1.0  # remember by default
        return cls({k: v.astype(np.float32) for k, v in made.items()}, tags)

    def _lstm(self, x: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        wx, wh = self.weights[f"{side}x"], self.weights[f"{side}h"]
        size = len(wh)
        h = c = np.zeros((len(x), size), np.float32)
        out = np.empty((*x.shape, size), np.float32)
        order = range(x.shape[1]) if side == "f" else range(x.shape[1] - 1, -1, -1)
        for t in order:
            z = wx[x[:, t]] + h @ wh
            gates, new = _sigmoid(z[:, :3 * size]), np.tanh(z[:, 3 * size:])
            i, f, o = gates[:, :size], gates[:, size:2 * size], gates[:, 2 * size:]
            before, memory = h, c
            c = f * c + i * new
            squashed = np.tanh(c)
            h = o * squashed
            out[:, t] = h
            if keep is not None:
                keep.append((t, before, memory, i, f, o, new, squashed))
        return out

    def _lstm_gradient(self, x, side, keep, outer, grads) -> None:
        wh = self.weights[f"{side}h"]
        h_grad = c_grad = np.zeros((len(x), len(wh)), np.float32)
        for t, before, memory, i, f, o, new, squashed in reversed(keep):
            h_grad = h_grad + outer[:, t]
            c_grad = c_grad + h_grad * o * (1 - squashed ** 2)
            z = np.concatenate([c_grad * new * i * (1 - i), c_grad * memory * f * (1 - f),
                                h_grad * squashed * o * (1 - o), c_grad * i * (1 - new ** 2)], 1)
            np.add.at(grads[f"{side}x"], x[:, t], z)
            grads[f"{side}h"] += before.T @ z
            h_grad, c_grad = z @ wh.T, c_grad * f

    def _emissions(self, states: np.ndarray) -> np.ndarray:
        return states @ self.weights["out"] + self.weights["bias"]

    def _loss_gradient(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict]:
        """CRF loss per character and its gradient over a batch of windows."""
        kept = {"f": [], "b": []}
        states = np.concatenate([self._lstm(x, s, kept[s]) for s in "fb"], 2)
        emit, move = self._emissions(states), self.weights["move"]
        count, length = x.shape
        alpha, beta = np.empty_like(emit), np.zeros_like(emit)
        alpha[:, 0] = emit[:, 0]
        for t in range(1, length):
            alpha[:, t] = emit[:, t] + _logsumexp(alpha[:, t - 1, :, None] + move, 1)
            s = length - 1 - t
            beta[:, s] = _logsumexp(move + (emit[:, s + 1] + beta[:, s + 1])[:, None], 2)
        total = _logsumexp(alpha[:, -1], 1)
        grads = {k: np.zeros_like(v) for k, v in self.weights.items()}
        rows, steps = np.arange(count)[:, None], np.arange(length)
        gold = emit[rows, steps, y].sum(1) + move[y[:, :-1], y[:, 1:]].sum(1)
        error = np.exp(alpha + beta - total[:, None, None])
        error[rows, steps, y] -= 1
        pairs = np.exp(alpha[:, :-1, :, None] + move + (emit + beta)[:, 1:, None] - total[:, None, None, None])
        grads["move"] = pairs.sum((0, 1))
        np.add.at(grads["move"], (y[:, :-1], y[:, 1:]), -1)
        flat = error.reshape(-1, self.tags)
        grads["out"], grads["bias"] = states.reshape(len(flat), -1).T @ flat, flat.sum(0)
        outer = error @ self.weights["out"].T
        half = outer.shape[2] // 2
        self._lstm_gradient(x, "f", kept["f"], outer[:, :, :half], grads)
        self._lstm_gradient(x, "b", kept["b"], outer[:, :, half:], grads)
        return float((total - gold).mean() / length), {k: v / x.size for k, v in grads.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 6, batch: int = 64,
            rate: float = 0.02, seed: int = 3) -> list[float]:
        """Train on windows ``x`` of character classes with tags ``y``; returns the losses."""
        rng, losses, step = np.random.default_rng(seed), [], 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // batch)):
                if not len(rows):
                    continue
                loss, grads = self._loss_gradient(x[rows], y[rows])
                losses.append(loss)
                step += 1
                for name, grad in grads.items():
                    first[name] = 0.9 * first[name] + 0.1 * grad
                    second[name] = 0.99 * second[name] + 0.01 * grad ** 2
                    move = first[name] / (1 - 0.9 ** step) / (
                        np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-6)
                    self.weights[name] -= (rate * move).astype(np.float32)
        return losses

    def tag(self, x: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window."""
        emit = self._emissions(np.concatenate([self._lstm(x, s) for s in "fb"], 2))
        move, length = self.weights["move"], x.shape[1]
        score, back = emit[:, 0], np.zeros(emit.shape, np.int8)
        for t in range(1, length):
            total = score[:, :, None] + move
            back[:, t] = total.argmax(1)
            score = total.max(1) + emit[:, t]
        tags = np.empty(x.shape, np.int8)
        tags[:, -1] = score.argmax(1)
        for t in range(length - 1, 0, -1):
            tags[:, t - 1] = back[np.arange(len(x)), t, tags[:, t]]
        return tags

"""A small character tagger: a bidirectional LSTM whose scores a conditional random field decodes, in numpy.

Characters are reduced to a few classes, so the LSTM's input layer is a table lookup. Both
reading directions run side by side, and all windows of a batch at once, which leaves one
small matrix product per character position. The random field learns which tag may follow
which. Training is by Adam on the exact gradient of the tags' likelihood; the seed is fixed,
so equal examples give equal models.
"""

from __future__ import annotations

import string

import numpy as np

HIDDEN = 24
WINDOW = 64
# Characters with a class of their own; the other classes are padding, digits, small letters,
# capitals, characters beyond ASCII, and the rest.
_OWN = "@.-+()_ ,\n:;/\"'=%#$&*"
_PAD, _DIGIT, _SMALL, _CAPITAL, _FOREIGN, _REST = range(6)
CLASSES = 6 + len(_OWN)
_CODES = np.full(129, _REST, np.uint8)
for _set, _code in ((string.digits, _DIGIT), (string.ascii_lowercase, _SMALL), (string.ascii_uppercase, _CAPITAL)):
    _CODES[[ord(c) for c in _set]] = _code
_CODES[[ord(c) for c in _OWN]] = np.arange(6, CLASSES)
_CODES[128] = _FOREIGN
_BOTH = np.arange(2)[:, None]


def classes(text: str) -> np.ndarray:
    """The class of each character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _CODES[np.minimum(points, 128)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class SpanTagger:
    """Tags each character of windows with one of `tags` numbers; 0 means outside of any span."""

    def __init__(self, tags: int, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 1 / np.sqrt(HIDDEN), shape).astype(np.float32)

        self.inputs = weights(2, CLASSES, 4 * HIDDEN)
        self.inputs[:, :, HIDDEN : 2 * HIDDEN] += 1  # remember by default
        self.recurrent = weights(2, HIDDEN, 4 * HIDDEN)
        self.output = weights(2 * HIDDEN, tags)
        self.bias = np.zeros(tags, np.float32)
        self.follow = np.zeros((tags, tags), np.float32)

    def _read(self, codes: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """Hidden states (window, position, both directions) and what training needs of each step."""
        count, length = codes.shape
        both = np.stack([codes, codes[:, ::-1]])
        state = cell = np.zeros((2, count, HIDDEN), np.float32)
        states, steps = np.empty((count, length, 2 * HIDDEN), np.float32), []
        for t in range(length):
            sums = self.inputs[_BOTH, both[:, :, t]] + state @ self.recurrent
            gates, new = _sigmoid(sums[..., : 3 * HIDDEN]), np.tanh(sums[..., 3 * HIDDEN :])
            enter, keep, leave = np.split(gates, 3, axis=2)
            before, cell = cell, keep * cell + enter * new
            shown = np.tanh(cell)
            steps.append((state, before, enter, keep, leave, new, shown))
            state = leave * shown
            states[:, t, :HIDDEN], states[:, length - 1 - t, HIDDEN:] = state
        return states, steps

    def _chain(self, scores: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the tags' negative log-likelihood for the scores and for `follow`."""
        count, length, width = scores.shape
        local = np.exp(scores - scores.max(axis=2, keepdims=True))
        step = np.exp(self.follow)
        forward, backward = np.empty_like(local), np.ones_like(local)
        forward[:, 0] = local[:, 0]
        for t in range(1, length):
            forward[:, t] = (forward[:, t - 1] @ step) * local[:, t]
            forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
        follow = np.zeros_like(self.follow)
        for t in range(length - 1, 0, -1):
            after = local[:, t] * backward[:, t]
            backward[:, t - 1] = after @ step.T
            total = (forward[:, t - 1] * backward[:, t - 1]).sum(axis=1, keepdims=True)
            follow += step * ((forward[:, t - 1] / total).T @ after)
            backward[:, t - 1] /= backward[:, t - 1].sum(axis=1, keepdims=True)
        share = forward * backward
        share /= share.sum(axis=2, keepdims=True)
        np.subtract.at(follow, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        return share - np.eye(width, dtype=np.float32)[tags], follow

    def _gradients(self, codes: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        count, length = codes.shape
        states, steps = self._read(codes)
        scores, follow = self._chain(states @ self.output + self.bias, tags)
        flat = scores.reshape(-1, scores.shape[2])
        output = states.reshape(-1, 2 * HIDDEN).T @ flat
        back = scores @ self.output.T
        recurrent, inputs = np.zeros_like(self.recurrent), np.zeros_like(self.inputs)
        both = np.stack([codes, codes[:, ::-1]])
        state = cell = np.zeros((2, count, HIDDEN), np.float32)
        marks = np.eye(CLASSES, dtype=np.float32)
        for t in range(length - 1, -1, -1):
            before_state, before, enter, keep, leave, new, shown = steps[t]
            state = state + np.stack([back[:, t, :HIDDEN], back[:, length - 1 - t, HIDDEN:]])
            cell = cell + state * leave * (1 - shown**2)
            sums = np.concatenate([cell * new * enter * (1 - enter), cell * before * keep * (1 - keep),
                                   state * shown * leave * (1 - leave), cell * enter * (1 - new**2)], axis=2)
            recurrent += before_state.transpose(0, 2, 1) @ sums
            inputs += marks[both[:, :, t]].transpose(0, 2, 1) @ sums
            state, cell = sums @ self.recurrent.transpose(0, 2, 1), cell * keep
        return [g / count for g in (inputs, recurrent, output, flat.sum(axis=0), follow)]

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 400, batch: int = 32, rate: float = 0.03) -> SpanTagger:
        """Learn from windows of character classes and their tags, both (window, WINDOW)."""
        rng = np.random.default_rng(11)
        weights = [self.inputs, self.recurrent, self.output, self.bias, self.follow]
        mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            chosen = rng.integers(len(codes), size=batch)
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            gradients = self._gradients(codes[chosen], tags[chosen])
            size = np.sqrt(sum(np.vdot(g, g) for g in gradients))
            for w, g, m, s in zip(weights, gradients, mean, spread):
                g = g * min(1.0, 5.0 / size)
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= pace * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
        return self

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window as a whole."""
        if not len(codes):
            return np.zeros(codes.shape, np.uint8)
        scores = self._read(codes)[0] @ self.output + self.bias
        best, origin = scores[:, 0], np.empty(scores.shape, np.uint8)
        for t in range(1, scores.shape[1]):
            reach = best[:, :, None] + self.follow
            origin[:, t] = reach.argmax(axis=1)
            best = reach.max(axis=1) + scores[:, t]
        tags = np.empty(codes.shape, np.uint8)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(scores.shape[1] - 1, 0, -1):
            tags[:, t - 1] = origin[np.arange(len(codes)), t, tags[:, t]]
        return tags

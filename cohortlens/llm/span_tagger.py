"""A character tagger in numpy: a bidirectional LSTM whose outputs feed a CRF.

Gates use the piecewise linear forms of the sigmoid and the hyperbolic tangent,
which cost a fraction of the exact ones and train as well at this size.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 4
WINDOW = 256
SHARED = 32  # characters that neighbouring windows have in common

# Characters by kind; every other one is a letter (lower, upper, beyond ASCII) or unknown.
SINGLE = "@._-+()%: \n"
CLASSES = len(SINGLE) + 6
# Windows decoded side by side; more would not fit the processor's cache.
WIDTH = 2048
CLASS_OF = np.full(0x110000, len(SINGLE) + 3, np.int8)
CLASS_OF[:128] = len(SINGLE) + 4
for _first, _last, _n in (("0", "9", 0), ("a", "z", 1), ("A", "Z", 2)):
    CLASS_OF[ord(_first):ord(_last) + 1] = len(SINGLE) + _n
CLASS_OF[[ord(char) for char in SINGLE]] = np.arange(len(SINGLE))
PAD = CLASSES - 1


def classes(text: str) -> np.ndarray:
    return CLASS_OF[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]


def gates(raw: np.ndarray) -> np.ndarray:
    """Input, forget and output gates and the candidate, in this order, in place."""
    np.clip(raw, -1, 1, out=raw)
    sigmoids = raw[:3 * HIDDEN]
    sigmoids += 1
    sigmoids *= 0.5
    return raw


class Tagger:
    """Tags every character with 0 (none) or a kind from 1 on."""

    def __init__(self, kinds: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.tags = kinds + 1
        draw = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
        self.weights = {f"{name}{way}": value for way in (0, 1) for name, value in (
            ("input", draw(4 * HIDDEN, CLASSES)), ("hidden", draw(4 * HIDDEN, HIDDEN)), ("out", draw(self.tags, HIDDEN)))}
        self.weights["bias"] = np.zeros((self.tags, 1), np.float32)
        self.weights["moves"] = np.zeros((self.tags, self.tags), np.float32)

    def emissions(self, symbols: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Scores (time, tag, window) of ``symbols`` (time, window)."""
        steps, width = symbols.shape
        scores = np.empty((steps, self.tags, width), np.float32)
        scores[:] = self.weights["bias"]
        for way, order in ((0, range(steps)), (1, range(steps - 1, -1, -1))):
            table, turn, out = (self.weights[f"{name}{way}"] for name in ("input", "hidden", "out"))
            state = cell = np.zeros((HIDDEN, width), np.float32)
            for t in order:
                raw = np.take(table, symbols[t], axis=1, mode="clip")
                raw += turn @ state
                g = gates(raw)
                before, entered = cell, state
                cell = g[HIDDEN:2 * HIDDEN] * cell
                cell += g[:HIDDEN] * g[3 * HIDDEN:]
                state = np.clip(cell, -1, 1)
                state *= g[2 * HIDDEN:3 * HIDDEN]
                scores[t] += out @ state
                if trace is not None:
                    trace.append((way, t, g, before, cell, entered, state))
        return scores

    def loss_gradient(self, symbols: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the CRF's negative log-likelihood, averaged over windows."""
        trace: list = []
        scores = self.emissions(symbols, trace)
        steps, width = symbols.shape
        moves = self.weights["moves"]
        forward, back = np.empty_like(scores), np.zeros_like(scores)
        total = lambda x, axis: (top := x.max(axis)) + np.log(np.exp(x - np.expand_dims(top, axis)).sum(axis))
        forward[0] = scores[0]
        for t in range(1, steps):
            forward[t] = scores[t] + total(forward[t - 1][:, None] + moves[:, :, None], 0)
        for t in range(steps - 2, -1, -1):
            back[t] = total(moves[:, :, None] + (scores[t + 1] + back[t + 1])[None], 1)
        whole = total(forward[-1], 0)
        error = np.exp(forward + back - whole)
        pairs = np.exp(forward[:-1, :, None] + moves[None, :, :, None] + (scores + back)[1:, None] - whole).sum((0, 3))
        np.subtract.at(pairs, (tags[:-1].ravel(), tags[1:].ravel()), 1)
        error -= tags[:, None] == np.arange(self.tags)[None, :, None]
        gradient = {name: np.zeros_like(value) for name, value in self.weights.items()}
        gradient["moves"], gradient["bias"] = pairs, error.sum((0, 2))[:, None]
        passed = {way: [np.zeros((HIDDEN, width), np.float32)] * 2 for way in (0, 1)}
        for way, t, g, before, cell, entered, state in reversed(trace):
            to_state, to_cell = passed[way]
            to_state = to_state + self.weights[f"out{way}"].T @ error[t]
            gradient[f"out{way}"] += error[t] @ state.T
            let_in, keep, show, new = (g[i * HIDDEN:(i + 1) * HIDDEN] for i in range(4))
            to_cell = to_cell + to_state * show * (np.abs(cell) < 1)
            slope = np.concatenate([0.5 * ((g[:3 * HIDDEN] > 0) & (g[:3 * HIDDEN] < 1)), np.abs(new) < 1])
            raw = np.concatenate([to_cell * new, to_cell * before, to_state * np.clip(cell, -1, 1), to_cell * let_in]) * slope
            gradient[f"hidden{way}"] += raw @ entered.T
            gradient[f"input{way}"] += raw @ np.eye(CLASSES, dtype=np.float32)[symbols[t]]
            passed[way] = [self.weights[f"hidden{way}"].T @ raw, to_cell * keep]
        return {name: value / width for name, value in gradient.items()}

    def fit(self, symbols: np.ndarray, tags: np.ndarray, rounds: int = 200, width: int = 64, rate: float = 0.03,
            seed: int = 7) -> Tagger:
        """Adam on random batches of the windows (window, time)."""
        random = np.random.default_rng(seed)
        first = {name: np.zeros_like(value) for name, value in self.weights.items()}
        second = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for n in range(1, rounds + 1):
            rows = random.integers(0, len(symbols), width)
            gradient = self.loss_gradient(symbols[rows].T, tags[rows].T)
            size = np.sqrt(sum(float((value ** 2).sum()) for value in gradient.values()))
            for name, value in gradient.items():
                value = value * min(1.0, 5 / (size + 1e-9))
                first[name] += 0.1 * (value - first[name])
                second[name] += 0.01 * (value ** 2 - second[name])
                step = rate * (1 - 0.9 * n / rounds) * first[name] / (1 - 0.9 ** n)
                self.weights[name] -= (step / (np.sqrt(second[name] / (1 - 0.99 ** n)) + 1e-6)).astype(np.float32)
        return self

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """The best tags (time, window) for ``symbols`` (time, window)."""
        scores, moves = self.emissions(symbols.astype(np.intp)), self.weights["moves"]
        # Where no tag comes so near to "none" that moves could repay the difference, "none" throughout is best.
        gain = 2 * float(moves.max() - moves[0, 0])
        open_ = np.flatnonzero((scores[:, 1:].max(axis=1) + gain >= scores[:, 0]).any(axis=0))
        tags = np.zeros(symbols.shape, np.int8)
        if len(open_):
            scores = scores[:, :, open_]
            best, came = scores[0], np.empty(scores.shape, np.int8)
            for t in range(1, len(scores)):
                paths = best[:, None] + moves[:, :, None]
                came[t] = paths.argmax(axis=0)
                best = paths.max(axis=0) + scores[t]
            at = best.argmax(axis=0)
            for t in range(len(scores) - 1, -1, -1):
                tags[t, open_] = at
                at = came[t, at, np.arange(len(open_))] if t else at
        return tags

    def tag(self, texts: list[str]) -> list[np.ndarray]:
        """Tags of whole texts. Each character takes its tag from the window in which it lies furthest from an edge."""
        step = WINDOW - SHARED
        symbols = [classes(text) for text in texts]
        counts = [max(1, -(-(len(row) - SHARED) // step)) for row in symbols]
        windows = np.full((sum(counts), WINDOW), PAD, np.int8)
        place = 0
        for row, count in zip(symbols, counts):
            for n in range(count):
                part = row[n * step:n * step + WINDOW]
                windows[place, :len(part)] = part
                place += 1
        parts = (np.ascontiguousarray(windows[n:n + WIDTH].T) for n in range(0, len(windows), WIDTH))
        tags = np.concatenate([windows[:0], *(self.decode(part).T for part in parts)])
        result, place = [], 0
        for row, count in zip(symbols, counts):
            joined = np.zeros(len(row), np.int8)
            for n in range(count):
                skip = SHARED // 2 if n else 0
                part = joined[n * step + skip:n * step + WINDOW]
                part[:] = tags[place, skip:skip + len(part)]
                place += 1
            result.append(joined)
        return result

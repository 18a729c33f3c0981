"""A gated recurrent network over words with a class-factored output, in numpy.

Frequent words are cut into classes of equal size by frequency; one more class
holds all other words.  The network predicts the class of the next word and,
within a class of frequent words, the word.
"""

from __future__ import annotations

import numpy as np

UNITS = 16
CLASS = 128  # words of a class
CLASSES = 32  # classes of frequent words
KNOWN = CLASS * CLASSES  # words that the network tells apart; this number stands for any other word

_BLOCK = 16384  # predictions whose probabilities are worked out at a time


class Network:
    """Weights and the two passes over them."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None):
        draw = np.random.Generator(np.random.PCG64(11))
        self.w = weights or {k: (draw.normal(size=size) * scale).astype(np.float32) for k, size, scale in (
            ("inputs", (KNOWN + 1, 3 * UNITS), 0.1), ("state", (UNITS, 3 * UNITS), 0.2),
            ("classes", (UNITS + 1, CLASSES + 1), 0.05),
            ("words", (CLASSES, UNITS + 1, CLASS), 0.05))}
        self.means = {k: np.zeros_like(x) for k, x in self.w.items()}
        self.spreads = {k: np.zeros_like(x) for k, x in self.w.items()}
        self.updates = 0

    def step(self, state: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
        """Next state after one word of each text, with the gates that led to it."""
        x = self.w["inputs"][words]
        held = state @ self.w["state"]
        gates = x[:, :2 * UNITS] + held[:, :2 * UNITS]
        np.tanh(gates, out=gates)  # a logistic function of twice the sum
        gates += 1
        gates *= 0.5
        old = held[:, 2 * UNITS:]
        new = gates[:, UNITS:] * old
        new += x[:, 2 * UNITS:]
        np.tanh(new, out=new)
        after = state - new
        after *= gates[:, :UNITS]
        after += new
        return after, gates, old, new

    def log_likelihood(self, states: np.ndarray, words: np.ndarray,
                       slopes: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural logarithm of each next word's probability, up to the choice among other words.

        With ``slopes`` the gradient of the mean negative logarithm is added to
        it, and the gradient of the states is returned as well.
        """
        kinds = (words // CLASS).astype(np.int16)
        order = np.argsort(kinds, kind="stable")  # words of a class lie side by side
        ends = np.searchsorted(kinds[order], np.arange(CLASSES + 1))
        states = np.concatenate([states, np.ones((len(states), 1), dtype=np.float32)], axis=1)[order]
        places = words[order] % CLASS
        logs, back = self._choice(states, self.w["classes"], kinds[order], slopes is not None)
        pull = None
        if slopes is not None:
            slopes["classes"] += states.T @ back.T / len(words)
            pull = back.T @ self.w["classes"].T
        for k in np.flatnonzero(np.diff(ends)):
            rows = slice(ends[k], ends[k + 1])
            part, back = self._choice(states[rows], self.w["words"][k], places[rows], slopes is not None)
            logs[rows] += part
            if slopes is not None:
                slopes["words"][k] += states[rows].T @ back.T / len(words)
                pull[rows] += back.T @ self.w["words"][k].T
        out = np.empty_like(logs)
        out[order] = logs
        if slopes is None:
            return out, None
        pulls = np.empty((len(words), UNITS), dtype=np.float32)
        pulls[order] = pull[:, :-1] / len(words)
        return out, pulls

    @staticmethod
    def _choice(states: np.ndarray, weights: np.ndarray, chosen: np.ndarray,
                backwards: bool) -> tuple[np.ndarray, np.ndarray | None]:
        """Logarithm of each chosen option's probability, and the gradient of all scores (a column per state)."""
        scores = weights.T @ states.T
        scores -= scores.max(axis=0)
        at = np.arange(len(chosen))
        logs = scores[chosen, at]
        shares = np.exp(scores, out=scores)
        total = shares.sum(axis=0)
        logs -= np.log(total)
        if not backwards:
            return logs, None
        shares /= total
        shares[chosen, at] -= 1
        return logs, shares

    def start_from_counts(self, counts: np.ndarray, others: int) -> None:
        """Let the untrained network give each word the probability of its count.

        ``counts`` has the frequent words in the order of their numbers, ``others`` counts all other words.
        """
        full = np.zeros(KNOWN)
        full[:len(counts)] = counts
        full = full.reshape(CLASSES, CLASS)
        self.w["words"][:, -1] = np.log(full + 0.5)
        self.w["classes"][-1] = np.log(np.append(full.sum(axis=1), others) + 0.5)

    def fit(self, line: np.ndarray, first: int, rate: float = 0.01, lanes: int = 256, window: int = 32) -> None:
        """Truncated backpropagation through time over all words of ``line``.

        The words follow one another in up to ``lanes`` parallel lanes, fewer where
        there is little text, so that it still gives enough steps.  The state is
        carried from window to window, gradients are not.  ``first`` is the
        word that ends a text and so precedes the next one.  Further calls go on
        with the running means of the gradients.
        """
        if not len(line):
            return
        lanes = min(lanes, 1 + len(line) // 2048)
        steps = -(-len(line) // lanes)
        # The last lane is filled up from the beginning.
        given = np.resize(np.concatenate([[first], line[:-1]]), (lanes, steps))
        wanted = np.resize(line, (lanes, steps))
        state = np.zeros((lanes, UNITS), dtype=np.float32)
        for at in range(0, steps, window):
            slopes = {k: np.zeros_like(x) for k, x in self.w.items()}
            state = self._window(state, given[:, at:at + window], wanted[:, at:at + window], slopes)
            self.updates += 1
            for k, slope in slopes.items():
                mean, spread = self.means[k], self.spreads[k]
                mean *= 0.9
                mean += 0.1 * slope
                slope *= slope
                slope *= 0.01
                spread *= 0.99
                spread += slope
                move = np.sqrt(spread, out=slope)
                move += 1e-6
                np.divide(mean, move, out=move)
                move *= rate * (1 - 0.99**self.updates)**0.5 / (1 - 0.9**self.updates)
                self.w[k] -= move

    def _window(self, state: np.ndarray, given: np.ndarray, wanted: np.ndarray,
                slopes: dict[str, np.ndarray]) -> np.ndarray:
        """One window forwards and backwards; returns the state after it."""
        before, kept = [], []
        for t in range(given.shape[1]):
            before.append(state)
            state, *gates = self.step(state, given[:, t])
            kept.append(gates)
        states = np.stack([*before[1:], state])
        pull = self.log_likelihood(states.reshape(-1, UNITS), wanted.T.reshape(-1), slopes)[1]
        pull = pull.reshape(states.shape)
        later = np.zeros_like(state)
        pulls = np.empty((given.shape[1], len(state), 3 * UNITS), dtype=np.float32)  # of the words' inputs
        held = np.empty_like(pulls)  # of what the state adds to them
        for t in reversed(range(given.shape[1])):
            later += pull[t]
            gates, old, new = kept[t]
            keep, reset = gates[:, :UNITS], gates[:, UNITS:]
            d_new = later * (1 - keep) * (1 - new * new)
            np.multiply(later, before[t] - new, out=pulls[t, :, :UNITS])
            np.multiply(d_new, old, out=pulls[t, :, UNITS:2 * UNITS])
            pulls[t, :, :2 * UNITS] *= 2 * gates * (1 - gates)
            pulls[t, :, 2 * UNITS:] = d_new
            held[t, :, :2 * UNITS] = pulls[t, :, :2 * UNITS]
            np.multiply(d_new, reset, out=held[t, :, 2 * UNITS:])
            later = later * keep + held[t] @ self.w["state"].T
        slopes["state"] += np.concatenate(before).T @ held.reshape(-1, 3 * UNITS)
        words = given.T.reshape(-1)
        order = np.argsort(words, kind="stable")
        own, begins = np.unique(words[order], return_index=True)
        slopes["inputs"][own] = np.add.reduceat(pulls.reshape(-1, 3 * UNITS)[order], begins, axis=0)
        return state

    def score(self, words: np.ndarray, first: np.ndarray, start: int) -> np.ndarray:
        """Log-likelihood of each whole text; ``first`` has the place where each begins.

        Texts run side by side, the longest first, so that those which have
        ended drop out.  The state passes through the whole of a text.
        """
        size = np.diff(first)
        order = np.argsort(-size, kind="stable")
        begins, size = first[:-1][order], size[order]
        total = np.zeros(len(size))
        state = np.zeros((len(size), UNITS), dtype=np.float32)
        states, wanted, texts, waiting = [], [], [], 0
        given = np.full(len(size), start)
        longest = int(size[0]) if len(size) else 0
        running = len(size) - np.searchsorted(size[::-1], np.arange(longest), side="right")
        for t, n in enumerate(running.tolist()):
            state = self.step(state[:n], given[:n])[0]
            given = words[begins[:n] + t]
            states.append(state)
            wanted.append(given)
            texts.append(n)
            waiting += n
            if waiting >= _BLOCK or t == longest - 1:
                logs = self.log_likelihood(np.concatenate(states), np.concatenate(wanted))[0]
                at = np.concatenate([np.arange(k) for k in texts])
                total += np.bincount(at, weights=logs, minlength=len(total))
                states, wanted, texts, waiting = [], [], [], 0
        out = np.empty(len(size))
        out[order] = total
        return out

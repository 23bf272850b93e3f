"""A gated recurrent language model in numpy with a class-factored softmax.

Frequent words are dealt into classes of equal size by frequency; one more class stands for all other words.  The
probability of a word is that of its class times that of the word within the class, both given the state.  Inside the
last class words follow their corpus counts, which the caller supplies, so the model needs no table of all words.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

WINDOW = 32
LIMIT = 80  # scores are held between -80 and 80, where sums of their exponentials are finite and above zero


def exponents(x: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of scores, which become their exponentials: the score at the ``right`` place of each, and the sum of these."""
    np.clip(x, -LIMIT, LIMIT, out=x)
    scores = x[np.arange(len(x)), right]
    np.exp(x, out=x)
    return scores, x @ np.ones(x.shape[1], x.dtype)


class GatedModel:
    """Words 0 to ``classes * size - 1`` have a class of ``size`` words; the next number is every other word.

    ``hidden`` is even.
    """

    def __init__(self, classes: int = 32, size: int = 64, hidden: int = 32, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.classes, self.size, self.hidden = classes, size, hidden
        self.other = classes * size
        small = lambda *shape: (draw.standard_normal(shape) * 0.08).astype(np.float32)
        by_gate = lambda rows: np.ascontiguousarray(small(rows, 3, hidden).swapaxes(0, 1)) * np.float32([-1, -1, 1])[:, None, None]
        # By gate: update, reset (both close as their scores rise) and new part.  The last row of the others is their bias.
        self.p = {"input": by_gate(self.other + 1), "state": by_gate(hidden),
                  "class": np.vstack([small(hidden, classes + 1), np.zeros((1, classes + 1), np.float32)]),
                  "word": np.concatenate([small(classes, hidden, size), np.zeros((classes, 1, size), np.float32)], axis=1)}

    def start_from_counts(self, counts: np.ndarray) -> None:
        """Set the biases to the counts of all words (frequent ones, then the sum of the others)."""
        grouped = np.maximum(counts[:-1], 0.5).reshape(self.classes, self.size)
        self.p["class"][-1] = np.log(np.append(grouped.sum(axis=1), max(counts[-1], 0.5)) / counts.sum())
        self.p["word"][:, -1] = np.log(grouped / grouped.sum(axis=1, keepdims=True))

    @np.errstate(over="ignore")  # a gate with an infinite exponential is shut
    def steps(self, before: np.ndarray, fresh: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """States after each of the words ``before`` (steps x lanes); ``fresh`` marks where a text begins.

        Also returns what the slopes need: the state before each step, the gates, the new part and the state's share in it.
        """
        n, begins = self.hidden, fresh.any(axis=1)
        parts = self.p["input"].take(before, axis=1)  # become the gates and the new part, step by step
        shares, prior, states = np.empty_like(parts), np.empty_like(parts[0]), np.empty_like(parts[0])
        for t in range(len(before)):
            old, gates, new, share = prior[t], parts[:2, t], parts[2, t], shares[:, t]
            old[:] = h
            if begins[t]:
                old[fresh[t]] = 0
            np.matmul(old, self.p["state"], out=share)
            gates += share[:2]
            np.exp(gates, out=gates)
            gates += 1
            np.reciprocal(gates, out=gates)
            h = np.multiply(gates[1], share[2], out=states[t])
            new += h
            np.tanh(new, out=new)
            np.subtract(old, new, out=h)
            h *= gates[0]
            h += new
        return states, (prior, *parts, shares[2])

    def by_class(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, slice]]]:
        """An order of the words by class, the states (with a one for the bias) and words in it, and the part of each class.

        The class of all other words comes last and has no part.
        """
        of = (words // self.size).astype(np.min_scalar_type(self.classes))  # short numbers are sorted in linear time
        edges = np.cumsum([0, *np.bincount(of, minlength=self.classes)[:self.classes]])
        order = np.argsort(of, kind="stable")
        ordered = np.ones((len(words), self.hidden + 1), states.dtype)
        ordered[:, :-1] = states.take(order, axis=0)
        return order, ordered, words[order], [(c, slice(*edges[c:c + 2])) for c in range(self.classes) if edges[c] < edges[c + 1]]

    def word_scores(self, states: np.ndarray, parts: list[tuple[int, slice]]) -> np.ndarray:
        """Scores of all words of its class for every state in a part."""
        scores = np.empty((parts[-1][1].stop if parts else 0, self.size), states.dtype)
        for c, part in parts:
            np.matmul(states[part], self.p["word"][c], out=scores[part])
        return scores

    def word_log_probability(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Natural log probability of each word given its state; for other words, that of their class."""
        order, states, words, parts = self.by_class(states, words)
        score, total = exponents(states @ self.p["class"], words // self.size)
        found = score - np.log(total)
        scores = self.word_scores(states, parts)
        score, total = exponents(scores, words[:len(scores)] % self.size)
        found[:len(scores)] += score - np.log(total)
        out = np.empty_like(found)
        out[order] = found
        return out

    def score(self, texts: list[np.ndarray], start: int, lanes: int = 256) -> np.ndarray:
        """Natural log probability of whole texts, given as word numbers; ``start`` is read before the first word.

        Texts lie end to end in lanes of about equal length; the state is carried from window to window and cleared
        where a text begins.  A text that would run over the end of a lane makes that lane longer, never shorter.
        """
        total = np.zeros(len(texts))
        lengths = np.array([len(t) for t in texts])
        most = max(int(lengths.max(initial=0)), -(-int(lengths.sum()) // lanes))
        rows: list[list[int]] = [[]]
        room = most
        for k in np.argsort(-lengths, kind="stable"):
            if lengths[k] > room:
                rows.append([])
                room = most
            rows[-1].append(k)
            room -= lengths[k]
        words = np.full((len(rows), most), -1, dtype=np.int32).T
        owner = np.zeros((len(rows), most), dtype=np.int32).T
        fresh = np.zeros((len(rows), most), dtype=bool).T
        for lane, own in enumerate(rows):
            at = 0
            for k in own:
                words[at:at + lengths[k], lane], owner[at:at + lengths[k], lane] = texts[k], k
                fresh[at:at + 1, lane] = True
                at += lengths[k]
        before = np.where(fresh, np.int32(start), np.concatenate([np.full((1, len(rows)), start, np.int32), words[:-1]])).clip(0)
        h = np.zeros((len(rows), self.hidden), np.float32)
        live = (words >= 0).sum(axis=0)
        for at in range(0, most, WINDOW):
            on = np.flatnonzero(live > at)
            part = slice(at, at + WINDOW)
            states, _ = self.steps(before[part][:, on], fresh[part][:, on], h[on])
            h[on] = states[-1]
            target = words[part][:, on]
            real = target >= 0
            total += np.bincount(owner[part][:, on][real], self.word_log_probability(states[real], target[real]), len(texts))
        return total

    def fit(self, pieces: Iterable[tuple[np.ndarray, np.ndarray]], start: int, lanes: int = 128, rate: float = 0.006) -> int:
        """Truncated backpropagation through time, by Adam, once over all words; returns their number.

        Each piece is a stream of texts laid end to end and the marks where they begin.  It is cut into ``lanes`` of equal
        length, and the state is carried from window to window.
        """
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        count = total = 0
        for stream, fresh in pieces:
            steps = -(-len(stream) // lanes)
            rest = steps * lanes - len(stream)  # the last lane starts anew from the beginning of the stream
            words = np.concatenate([stream, np.resize(stream, rest)]).reshape(lanes, steps).T
            first = np.concatenate([fresh, np.resize(fresh, rest)]).reshape(lanes, steps).T.copy()
            before = np.concatenate([np.full((1, lanes), start), words[:-1]])
            first[:1] = True
            before[first] = start
            h = np.zeros((lanes, self.hidden), np.float32)
            for at in range(0, steps, WINDOW):
                part = slice(at, at + WINDOW)
                states, kept = self.steps(before[part], first[part], h)
                h, count = states[-1], count + 1
                for name, slope in self.slopes(before[part], first[part], words[part], states, kept).items():
                    mean, square = moments[name]  # ten and a hundred times the running means
                    mean *= 0.9
                    mean += slope
                    slope *= slope
                    square *= 0.99
                    square += slope
                    unit = (0.01 / (1 - 0.99 ** count)) ** 0.5
                    np.sqrt(square, out=slope)
                    slope += 1e-6 / unit
                    np.divide(mean, slope, out=slope)
                    slope *= 0.1 * rate / (1 - 0.9 ** count) / unit
                    self.p[name] -= slope
            total += len(stream)
        return total

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([v.ravel() for v in self.p.values()])

    def set_flat(self, weights: np.ndarray) -> None:
        edges = np.cumsum([v.size for v in self.p.values()])[:-1]
        self.p = {k: w.reshape(v.shape).astype(np.float32) for (k, v), w in zip(self.p.items(), np.split(weights, edges))}

    def slopes(self, before: np.ndarray, fresh: np.ndarray, words: np.ndarray, states: np.ndarray,
               kept: tuple[np.ndarray, ...]) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log probability of a window."""
        n, slope = self.hidden, {k: np.zeros_like(v) for k, v in self.p.items()}
        order, flat, target, parts = self.by_class(states.reshape(-1, n), words.reshape(-1))

        def misses(scores: np.ndarray, right: np.ndarray) -> np.ndarray:
            _, total = exponents(scores, right)
            scores *= (1 / (total * len(target)))[:, None]
            scores[np.arange(len(right)), right] -= 1 / len(target)
            return scores

        miss = misses(flat @ self.p["class"], target // self.size)
        slope["class"] = flat.T @ miss
        ordered = miss @ self.p["class"][:-1].T
        miss = self.word_scores(flat, parts)
        misses(miss, target[:len(miss)] % self.size)
        for c, part in parts:
            np.matmul(flat[part].T, miss[part], out=slope["word"][c])
            ordered[part] += miss[part] @ self.p["word"][c, :-1].T
        back = np.empty_like(ordered)
        back[order] = ordered

        prior, update, reset, new, share = kept
        back, begins, carried = back.reshape(states.shape), fresh.any(axis=1), np.zeros_like(prior[0])
        inputs, in_new = np.empty((3, *states.shape), back.dtype), np.empty_like(back)
        to_state, through = self.p["state"].swapaxes(1, 2), np.empty((3, *carried.shape), back.dtype)
        for t in reversed(range(len(before))):
            d = back[t] + carried
            past = d * (1 - update[t])
            np.multiply(past * update[t], new[t] - prior[t], out=inputs[0, t])
            np.multiply(past, 1 - new[t] * new[t], out=inputs[2, t])
            np.multiply(inputs[2, t], reset[t], out=in_new[t])
            np.multiply(in_new[t] * share[t], reset[t] - 1, out=inputs[1, t])
            np.matmul(inputs[:2, t], to_state[:2], out=through[:2])
            np.matmul(in_new[t], to_state[2], out=through[2])
            np.multiply(d, update[t], out=carried)
            for part in through:
                carried += part
            if begins[t]:
                carried[fresh[t]] = 0
        for k, own in enumerate((inputs[0], inputs[1], in_new)):
            slope["state"][k] = prior.reshape(-1, n).T @ own.reshape(-1, n)
        read = before.reshape(-1).astype(np.min_scalar_type(self.other))
        order = np.argsort(read, kind="stable")
        read = read[order]
        runs = np.flatnonzero(np.append(True, read[1:] != read[:-1]))
        pairs = np.result_type(back, np.complex64)  # two numbers are added at once, as the parts of a complex one
        slope["input"].view(pairs)[:, read[runs]] = np.add.reduceat(inputs.reshape(3, -1, n).take(order, axis=1).view(pairs), runs, axis=1)
        return slope

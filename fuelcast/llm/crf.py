"""A small linear-chain conditional random field over word features.

Each token's label scores are the summed weights of its own features and of
those of the tokens at the given offsets around it; a transition matrix links
neighbouring labels. Sequences are processed side by side, one position at a
time, so a batch costs a few array operations per position of its longest text
and memory in proportion to its tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

CACHED_WORDS = 200_000
LEARNING_RATE = 0.25
L2 = 1e-4


class _Positions:
    """Token rows of each position, for sequences laid end to end."""

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        self.first = (np.cumsum(lengths) - lengths)[order]
        ordered = lengths[order]
        self.longest = int(ordered[0]) if len(ordered) else 0
        self.open = np.searchsorted(-ordered, -np.arange(self.longest), side="left")

    def rows(self, at: int) -> np.ndarray:
        return self.first[: self.open[at]] + at


class ChainCrf:
    """Weights of a trained model, and a bounded cache of scored words."""

    def __init__(self, features: Callable[[str], Sequence[str]], offsets: Sequence[int], labels: int):
        self.features, self.offsets, self.labels = features, tuple(offsets), labels
        self.screen: Callable[[str], bool] | None = None
        self.index: dict[str, int] = {}
        self.weights = np.zeros((1, len(self.offsets) * labels))
        self.steps = np.zeros((labels, labels))
        self.start = np.zeros(labels)
        self.forget()

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("words", "scores")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}
        self.scores = np.zeros((1, self.weights.shape[1]))

    def word_ids(self, tokens: list[str]) -> np.ndarray:
        """Rows of ``scores`` for the tokens; new words are scored together.

        Words that fail ``screen``, a quick test that every word with a known
        feature passes, share row zero, which holds no scores.
        """
        if len(self.words) > CACHED_WORDS:
            self.forget()
        words, find, screen = self.words, self.index.get, self.screen
        new = set(tokens).difference(words)
        if screen:
            words.update(dict.fromkeys(new, 0))
            new = [w for w in new if screen(w)]
        if new:
            words.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            lists = [[find(f, 0) for f in self.features(w)] or [0] for w in new]
            bounds = np.cumsum([0, *map(len, lists[:-1])])
            flat = np.fromiter((i for ids in lists for i in ids), dtype=np.int64)
            self.scores = np.concatenate([self.scores, np.add.reduceat(self.weights[flat], bounds)])
        return np.fromiter(map(words.__getitem__, tokens), dtype=np.int64, count=len(tokens))

    def neighbours(self, lengths: np.ndarray):
        """Per offset, the tokens that have a neighbour there in their sequence, and those neighbours."""
        ends = np.repeat(np.cumsum(lengths), lengths)
        begins = ends - np.repeat(lengths, lengths)
        places = np.arange(len(ends))
        for offset in self.offsets:
            here = places[(places + offset >= begins) & (places + offset < ends)] if offset else places
            yield here, here + offset

    def emissions(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Label scores per token, each with its neighbours' share."""
        out = np.zeros((len(ids), self.labels))
        for k, (here, there) in enumerate(self.neighbours(lengths)):
            out[here] += self.scores[ids[there], k * self.labels: (k + 1) * self.labels]
        return out

    def marginals(self, emit: np.ndarray, lengths: np.ndarray, counts: np.ndarray | None = None,
                  weights: np.ndarray | None = None) -> np.ndarray:
        """Label probabilities per token, by the forward-backward algorithm.

        ``counts``, if given, gets the expected number of each transition,
        every token counted with its weight.
        """
        at = _Positions(lengths)
        local = np.exp(emit - emit.max(axis=1, keepdims=True)) if len(emit) else emit
        steps = np.exp(self.steps)
        ahead = np.empty_like(local)
        for t in range(at.longest):
            rows = at.rows(t)
            here = local[rows] * (ahead[rows - 1] @ steps if t else np.exp(self.start))
            ahead[rows] = here / here.sum(axis=1, keepdims=True)
        back = np.ones_like(local)
        for t in range(at.longest - 1, 0, -1):
            rows = at.rows(t)
            later = local[rows] * back[rows]
            message = later @ steps.T
            if counts is not None:
                pair = ahead[rows - 1][:, :, None] * steps * later[:, None, :]
                counts += np.einsum("n,nij->ij", weights[rows] / pair.sum(axis=(1, 2)), pair)
            back[rows - 1] = message / message.sum(axis=1, keepdims=True)
        both = ahead * back
        return both / both.sum(axis=1, keepdims=True) if len(both) else both

    def best_labels(self, emit: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The most probable label sequences, by the Viterbi algorithm; ties go to the lower label."""
        at = _Positions(lengths)
        best = emit.copy()
        came_from = np.zeros(emit.shape, dtype=np.int8)
        for t in range(at.longest):
            rows = at.rows(t)
            if t:
                paths = best[rows - 1][:, :, None] + self.steps
                came_from[rows] = paths.argmax(axis=1)
                best[rows] += paths.max(axis=1)
            else:
                best[rows] += self.start
        labels = np.zeros(len(emit), dtype=np.int8)
        last = np.cumsum(lengths)[lengths > 0] - 1
        labels[last] = best[last].argmax(axis=1)
        for t in range(at.longest - 1, 0, -1):
            rows = at.rows(t)
            labels[rows - 1] = came_from[rows, labels[rows]]
        return labels


def fit(features, offsets, labels: int, tokens: list[str], lengths: np.ndarray, gold: np.ndarray,
        repeats: np.ndarray | None = None, passes: int = 40) -> ChainCrf:
    """Train on labelled sequences by gradient ascent (Adam) on the conditional likelihood.

    ``tokens`` lie end to end, ``lengths`` per sequence, ``gold`` is one label
    per token. ``repeats`` counts how often each sequence occurs.
    """
    model = ChainCrf(features, offsets, labels)
    repeats = np.ones(len(lengths)) if repeats is None else repeats
    weights = np.repeat(repeats, lengths).astype(float)
    words = {w: i for i, w in enumerate(dict.fromkeys(tokens))}
    ids = np.fromiter(map(words.__getitem__, tokens), dtype=np.int64, count=len(tokens))
    lists = [features(w) for w in words]
    for names in lists:
        for name in names:
            model.index.setdefault(name, len(model.index) + 1)
    word_of = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    feature_of = np.fromiter((model.index[f] for names in lists for f in names), dtype=np.int64)
    params = [np.zeros((len(model.index) + 1, len(model.offsets) * labels)), model.steps, model.start]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    truth = np.eye(labels)[gold]
    firsts = (np.cumsum(lengths) - lengths)[lengths > 0]
    inner = np.setdiff1d(np.arange(len(tokens)), firsts)
    seen_steps = np.zeros((labels, labels))
    np.add.at(seen_steps, (gold[inner - 1], gold[inner]), weights[inner])

    def summed(into: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(into, values[:, c], size) for c in range(values.shape[1])], axis=1)

    for step in range(1, passes + 1):
        model.scores = summed(word_of, params[0][feature_of], len(lists))
        expected = np.zeros((labels, labels))
        chances = model.marginals(model.emissions(ids, lengths), lengths, expected, weights)
        error = (truth - chances) * weights[:, None]
        per_word = np.concatenate([
            summed(ids[there], error[here], len(lists)) for here, there in model.neighbours(lengths)], axis=1)
        slopes = [summed(feature_of, per_word[word_of], len(params[0])), seen_steps - expected, error[firsts].sum(axis=0)]
        for p, slope, (mean, square) in zip(params, slopes, moments):
            slope = slope / repeats.sum() - L2 * p
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            p += LEARNING_RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    model.weights = params[0]
    model.forget()
    return model

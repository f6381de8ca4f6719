"""A character-level bidirectional LSTM with CRF transitions, trained and applied in numpy.

Texts are read in overlapping windows.  All windows of a batch take each step
together, longest first, so the work of a step is one small matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Characters of a window that are its own, and those it shares with each neighbour.
CORE, MARGIN = 448, 32

_PUNCTUATION = "@.+-()[]_%/:,;#*=<>\"'&!?|"
# Class of each ASCII character: 0 stands for the text's border, then digits, blanks, letters, punctuation, others.
_CLASSES = np.full(129, 3 + 26 + len(_PUNCTUATION), np.uint8)
_CLASSES[48:58], _CLASSES[[9, 10, 11, 12, 13, 32]] = 1, 2
_CLASSES[65:91] = _CLASSES[97:123] = np.arange(3, 29)
_CLASSES[[ord(c) for c in _PUNCTUATION]] = np.arange(29, 29 + len(_PUNCTUATION))
_CLASSES[128] = _CLASSES[0] + 1
N_CLASSES = int(_CLASSES.max()) + 1


def classes(text: str) -> np.ndarray:
    """The class of each code point."""
    return _CLASSES[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128)]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def _crf_gradient(scores: np.ndarray, tags: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the negative log-likelihood of ``tags`` (steps x texts) by the scores and the transitions.

    Each text enters from tag 0.
    """
    ahead, behind = [scores[0] + moves[0]], [np.zeros_like(scores[0])]
    for s in scores[1:]:
        ahead.append(s + _log_sum(ahead[-1][:, :, None] + moves, 1))
    for s in scores[:0:-1]:
        behind.append(_log_sum(moves + (s + behind[-1])[:, None, :], 2))
    ahead, behind = np.stack(ahead), np.stack(behind[::-1])
    whole = _log_sum(ahead[-1], 1)
    share = np.exp(ahead + behind - whole[:, None])
    pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores + behind)[1:, :, None, :] - whole[:, None, None]).sum(axis=(0, 1))
    np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
    by_score = share - np.eye(scores.shape[2], dtype=scores.dtype)[tags]
    pairs[0] += by_score[0].sum(axis=0)
    return by_score, pairs


def _read(x: np.ndarray, table: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, list]:
    """States of one direction over ``x`` (steps x texts), and what the gradient needs."""
    h = c = np.zeros((x.shape[1], back.shape[0]), table.dtype)
    states, kept = [], []
    for step in x:
        i, f, o, g = np.split(np.tanh(table[step] + h @ back), 4, axis=1)
        i, f, o = (i + 1) / 2, (f + 1) / 2, (o + 1) / 2
        before, c = c, f * c + i * g
        kept.append((h, before, i, f, o, g, t := np.tanh(c)))
        h = o * t
        states.append(h)
    return np.stack(states), kept


def _unread(x: np.ndarray, kept: list, by_state: np.ndarray, table: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients by ``table`` and ``back``, given those by the states."""
    by_back, steps = np.zeros_like(back), []
    dh = dc = 0.0
    for (h, before, i, f, o, g, t), above in zip(reversed(kept), by_state[::-1]):
        dh = dh + above
        dc = dc + dh * o * (1 - t * t)
        # i, f and o are (1 + tanh) / 2, whose slope by tanh's argument is 2 s (1 - s).
        d = np.concatenate([dc * g * 2 * i * (1 - i), dc * before * 2 * f * (1 - f), dh * t * 2 * o * (1 - o), dc * i * (1 - g * g)], axis=1)
        by_back += h.T @ d
        dh, dc = d @ back.T, dc * f
        steps.append(d)
    return (np.arange(len(table))[:, None] == x.ravel()).astype(table.dtype) @ np.concatenate(steps[::-1]), by_back


@dataclass
class Tagger:
    """``weights``: for each direction the gates' inputs by character class and by state, and the tags' scores by state;
    then the tags' own scores and the transitions."""

    weights: list[np.ndarray]

    @classmethod
    def train(cls, texts: np.ndarray, tags: np.ndarray, n_tags: int, units: int = 16, rounds: int = 600, batch: int = 64,
              rate: float = 0.01, seed: int = 5) -> Tagger:
        """Learns from windows of character classes and their tags (both windows x steps), tag 0 being none."""
        random = np.random.default_rng(seed)
        normal = lambda *shape: (random.standard_normal(shape) * 0.2).astype(np.float32)
        w = [a for _ in range(2) for a in (normal(N_CLASSES, 4 * units), normal(units, 4 * units), normal(units, n_tags))]
        w += [normal(n_tags), normal(n_tags, n_tags)]
        for table in (w[0], w[3]):
            table[:, units:2 * units] += 0.5  # remember, to begin with
        mean, square = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w]
        for k in range(1, rounds + 1):
            pick = random.integers(0, len(texts), batch)
            x, y = texts[pick].T, tags[pick].T
            there, kept_there = _read(x, w[0], w[1])
            again, kept_again = _read(x[::-1], w[3], w[4])
            by_score, by_move = _crf_gradient(there @ w[2] + again[::-1] @ w[5] + w[6], y, w[7])
            flat = by_score.reshape(-1, n_tags)
            units_of = lambda states: states.reshape(-1, units).T
            grads = [*_unread(x, kept_there, by_score @ w[2].T, w[0], w[1]), units_of(there) @ flat,
                     *_unread(x[::-1], kept_again, (by_score @ w[5].T)[::-1], w[3], w[4]), units_of(again[::-1]) @ flat,
                     flat.sum(axis=0), by_move]
            norm = np.sqrt(sum(float((g * g).sum()) for g in grads)) / batch
            step = rate * min(1, 2 * (1 - k / (rounds + 1)))
            for a, g, m, s in zip(w, grads, mean, square):
                g = g / batch / max(1.0, norm)
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                a -= (step * (m / (1 - 0.9 ** k)) / (np.sqrt(s / (1 - 0.99 ** k)) + 1e-8)).astype(np.float32)
        return cls(w)

    def _scores(self, x: np.ndarray, start: np.ndarray, size: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Tag scores of the windows ``x[start:start + size]``, longest first; row ``place + t`` is a window's step t."""
        live = np.searchsorted(-size, -np.arange(int(size[0])), "left")  # windows that have each step
        before = np.cumsum(live) - live
        step = np.arange(len(place)).repeat(size)
        t = np.arange(int(size.sum())) - place.repeat(size)
        there, again = (self._direction(x, start, size, live, w, forward) for w, forward in ((self.weights[:3], True), (self.weights[3:6], False)))
        out = there.take(before[t] + step, axis=0)
        out += again.take(before[size.repeat(size) - 1 - t] + step, axis=0)
        return out + self.weights[6]

    def _direction(self, x: np.ndarray, start: np.ndarray, size: np.ndarray, live: np.ndarray, weights: list[np.ndarray],
                   forward: bool) -> np.ndarray:
        """What one direction adds to the tag scores: all windows' first steps in its order, then all second ones, and so on.

        States are kept at twice their size, and each gate in an array of its
        own, which leaves few and contiguous operations.
        """
        table, back, tag = weights
        tables = [np.ascontiguousarray(a) for a in np.split(table, 4, axis=1)]
        backs = [np.ascontiguousarray(a) for a in np.split(back / 2, 4, axis=1)]
        tag = tag / 2
        h, c = np.zeros((2, len(start), len(back)), np.float32)
        out = np.empty((int(live.sum()), tag.shape[1]), np.float32)
        done = 0
        for t, n in enumerate(live.tolist()):
            seen = x.take(start[:n] + t if forward else start[:n] + size[:n] - (1 + t)).astype(np.intp)
            gates = []
            for a, b in zip(tables, backs):
                gate = a.take(seen, axis=0)
                gate += h[:n] @ b
                gates.append(np.tanh(gate, out=gate))
            i, f, o, g = gates
            i += 1
            f += 1
            o += 1
            i *= g
            f *= c[:n]
            f += i
            f *= 0.5
            c = f
            h = np.tanh(f)
            h *= o
            np.matmul(h, tag, out=out[done:done + n])
            done += n
        return out

    def _may_have_tags(self, scores: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The windows whose best path may hold a tag other than 0.  The others' certainly doesn't, so it needn't be searched.

        A tagged run gains at most the largest sum of consecutive gains, less
        the least that entering it costs.
        """
        moves = self.weights[7]
        stay = moves[1:, 1:].max(axis=0) - moves[0, 0]
        toll = float((moves[0, 0] + stay - moves[0, 1:]).min() + min(0, (moves[0, 0] - moves[1:, 0]).min()))
        gain = scores[:, 1] + stay[0]
        for k in range(1, len(stay)):
            np.maximum(gain, scores[:, k + 1] + stay[k], out=gain)
        gain -= scores[:, 0]
        total = np.cumsum(gain, dtype=np.float64)
        size = np.diff(np.append(place, len(total)))
        total -= (total - gain)[place].repeat(size)
        # Each window's sums are moved below those of the one before, so that the running minimum begins anew.
        total -= (np.arange(len(place)) * (2 * np.abs(total).max() + np.abs(gain).max() + 1)).repeat(size)
        return np.maximum.reduceat(total - np.minimum.accumulate(total - gain), place) > toll - 1e-3

    def spans(self, texts: list[np.ndarray], needed: list[np.ndarray] | None = None) -> list[list[tuple[int, int, int]]]:
        """(tag, start, end) of each text's tagged runs.

        A run that a window's border cuts is joined with its other part in the next window.
        If only runs with certain characters matter, ``needed`` marks these in
        each text; windows without one in them or in the next one are skipped.
        """
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        lengths = np.array([len(t) for t in texts], np.int64)
        if not lengths.sum():
            return found
        parts = -(-lengths // CORE)
        text = np.repeat(np.arange(len(texts)), parts)
        part = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
        first = np.maximum(part * CORE - MARGIN, 0)
        size = np.minimum((part + 1) * CORE + MARGIN, lengths[text]) - first
        if needed is not None:
            marked = np.logical_or.reduceat(np.append(np.concatenate(needed), False), (np.cumsum(lengths) - lengths)[text] + part * CORE)
            marked[1:] |= marked[:-1].copy()
            marked[:-1] |= marked[1:].copy()
            text, first, size = text[marked], first[marked], size[marked]
            if not len(text):
                return found
        order = np.argsort(-size, kind="stable")
        text, first, size = text[order], first[order], size[order]
        place = np.cumsum(size) - size
        scores = self._scores(np.concatenate(texts), (np.cumsum(lengths) - lengths)[text] + first, size, place)
        rows = np.flatnonzero(self._may_have_tags(scores, place))
        for row, tags in zip(rows, self._best_paths(scores, place[rows], size[rows])):
            cuts = [0, *(1 + np.flatnonzero(np.diff(tags))).tolist(), len(tags)]
            found[text[row]] += [(int(tags[a]), int(first[row]) + a, int(first[row]) + b) for a, b in zip(cuts, cuts[1:]) if tags[a]]
        return [_joined(f) for f in found]

    def _best_paths(self, scores: np.ndarray, place: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
        """Viterbi's path through each window, longest first."""
        if not len(size):
            return []
        moves = self.weights[7]
        best, came = scores[place] + moves[0], np.zeros((int(size[0]), len(size), len(moves)), np.int8)
        live = len(size)
        for t in range(1, int(size[0])):
            while size[live - 1] <= t:
                live -= 1
            ways = best[:live, :, None] + moves
            came[t, :live] = ways.argmax(axis=1)
            best[:live] = ways.max(axis=1) + scores[place[:live] + t]
        paths = []
        last = best.argmax(axis=1)
        for row, n in enumerate(size):
            path = np.empty(n, np.int8)
            path[-1] = last[row]
            if n > 1:
                steps = came[:n, row].tolist()
                tag = int(last[row])
                for t in range(int(n) - 1, 0, -1):
                    tag = steps[t][tag]
                    path[t - 1] = tag
            paths.append(path)
        return paths


def _joined(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Sorted spans, with those of one tag that overlap made one."""
    out: list[tuple[int, int, int]] = []
    for tag, start, end in sorted(spans):
        if out and out[-1][0] == tag and start < out[-1][2]:
            out[-1] = (tag, out[-1][1], max(end, out[-1][2]))
        else:
            out.append((tag, start, end))
    return out

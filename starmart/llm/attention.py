"""A small causal self-attention model in numpy: one layer that predicts the class of the next token.

Classes stand in groups. The model first predicts the group and then, with weights of that
group, the class in it, so the work for a token grows with the square root of the classes.

Texts are cut into windows. To learn, windows lie end to end and every token in them is
predicted. To score, windows overlap, and only the tokens that the window before did not
hold are predicted: each token once, from all tokens before it in its window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

CONTEXT = 16  # tokens in a window
STEP = 12  # tokens that a window adds to the one before when scoring
WIDTH = 16
BATCH = 256  # windows handled at once
RATE = 0.01

Weights = dict[str, np.ndarray]


def members(classes: int) -> int:
    """How many classes stand in a group."""
    return math.isqrt(classes - 1) + 1


def shapes(classes: int) -> dict[str, tuple[int, ...]]:
    """The model's arrays; class number ``classes`` stands for no token. Last rows of outputs are added as they are."""
    square, size = (WIDTH, WIDTH), members(classes)
    return {
        "token": (classes + 1, WIDTH),
        "place": (CONTEXT, WIDTH),
        "query": square,
        "key": square,
        "value": square,
        "group": (WIDTH + 1, -(-classes // size)),
        "output": (-(-classes // size), WIDTH + 1, size),
    }


def initial(share: np.ndarray) -> Weights:
    """Weights that predict each class by its ``share`` of all tokens, whatever came before."""
    rng = np.random.default_rng(0)
    weights = {k: rng.normal(0, 0.1 if k in ("token", "place") else WIDTH**-0.5, s) for k, s in shapes(len(share)).items()}
    groups, _, size = weights["output"].shape
    shares = np.full(groups * size, 1e-12)
    shares[: len(share)] = np.maximum(share, 1e-12)
    shares = shares.reshape(groups, size)
    total = shares.sum(axis=1, keepdims=True)
    weights["group"] *= 0.01
    weights["output"] *= 0.01
    weights["group"][-1] = np.log(total[:, 0])
    weights["output"][:, -1] = np.log(shares / total)
    return {k: v.astype(np.float32) for k, v in weights.items()}


def flat(weights: Weights) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights.values()])


def unflat(values: np.ndarray, classes: int) -> Weights:
    weights, start = {}, 0
    for name, shape in shapes(classes).items():
        size = int(np.prod(shape))
        weights[name] = values[start : start + size].reshape(shape).astype(np.float32)
        start += size
    return weights


def windows(texts: list[np.ndarray], classes: int, start: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """The classes of whole texts as one row, and where its windows begin.

    A window is CONTEXT + 1 classes, its last ``step`` are to be predicted. Before the first
    token of a text stands the class ``start``, and around it ``classes``, for no token.
    """
    before = np.full(CONTEXT - step + 1, classes, np.int16)
    before[-1] = start
    rows, begins, length = [], [], 0
    for text in texts:
        count = -(-len(text) // step)
        rows += [before, text, np.full(count * step - len(text), classes, np.int16)]
        begins.append(length + step * np.arange(count))
        length += len(before) + count * step
    return np.concatenate(rows or [before[:0]]).astype(np.int16), np.concatenate(begins or [np.empty(0, np.int64)])


def batches(row: np.ndarray, begins: np.ndarray, step: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows in groups: the tokens that are known, and those to be predicted."""
    for n in range(0, len(begins), BATCH):
        window = row[begins[n : n + BATCH, None] + np.arange(CONTEXT + 1)]
        yield window[:, :-1], window[:, -step:]


def _chances(x: np.ndarray) -> np.ndarray:
    """Softmax over the last axis. Sums as products with ones are several times faster."""
    ones = np.ones((x.shape[-1], 1), np.float32)
    with np.errstate(over="ignore"):
        chance = np.exp(x)
        total = chance @ ones
    if total.size and not (total.min() > 1e-30 and total.max() < 1e30):  # values far from 0
        chance = np.exp(x - x.max(axis=-1, keepdims=True))
        total = chance @ ones
    chance /= total
    return chance


def _states(w: Weights, known: np.ndarray, step: int) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """What the last ``step`` places tell about their next token, a 1 at the end, and what the gradient needs."""
    nothing, n = len(w["token"]) - 1, len(known)
    x = w["token"].take(known.ravel(), axis=0).reshape(n, CONTEXT, WIDTH)
    x += w["place"]
    last = np.ascontiguousarray(x[:, -step:])
    query = (last.reshape(-1, WIDTH) @ (w["query"] * np.float32(WIDTH**-0.5))).reshape(last.shape)
    key, value = ((x.reshape(-1, WIDTH) @ w[k]).reshape(x.shape) for k in ("key", "value"))
    heed = query @ np.ascontiguousarray(key.transpose(0, 2, 1))
    # Later tokens and places without a token are not heeded.
    heed += np.where(np.arange(CONTEXT) > np.arange(CONTEXT - step, CONTEXT)[:, None], np.float32(-1e9), np.float32(0))
    if (empty := known[:, 0] == nothing).any():
        heed[empty] += np.where(known[empty] == nothing, np.float32(-1e9), np.float32(0))[:, None]
    heed = _chances(heed)
    state = np.ones((n, step, WIDTH + 1), x.dtype)
    np.add(last, heed @ value, out=state[:, :, :-1])
    return state.reshape(-1, WIDTH + 1), (x, last, query, key, value, heed)


def predict(w: Weights, known: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """The chance of each class at the last ``step`` places, and of each group."""
    state, _ = _states(w, known, step)
    group = _chances(state @ w["group"])
    within = _chances(state @ w["output"])
    return (group.T[:, :, None] * within).transpose(1, 0, 2).reshape(len(state), -1), group


def _wanted(w: Weights, state: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of the tokens that exist, by group: their places, states, group, class in it, and the chances of all groups and of that group's classes."""
    groups, _, size = w["output"].shape
    order = np.argsort(wanted, kind="stable")
    order = order[: np.count_nonzero(wanted < len(w["token"]) - 1)]
    group, member = np.divmod(wanted[order], np.int16(size))
    state = state.take(order, axis=0)
    cuts = np.searchsorted(group, np.arange(groups + 1))
    within = np.empty((len(order), size), state.dtype)
    for g in np.flatnonzero(np.diff(cuts)).tolist():
        np.matmul(state[cuts[g] : cuts[g + 1]], w["output"][g], out=within[cuts[g] : cuts[g + 1]])
    return order, state, cuts, group, member, _chances(state @ w["group"]), _chances(within)


def surprise(w: Weights, known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The natural logarithm of each wanted class's chance, in order and without places that hold no token."""
    state, _ = _states(w, known, wanted.shape[1])
    wanted = wanted.ravel()
    order, _, _, group, member, groups, within = _wanted(w, state, wanted)
    place = np.arange(len(order))
    found = np.zeros(len(wanted), np.float32)
    found[order] = np.log(np.maximum(groups[place, group] * within[place, member], np.float32(1e-30)))
    return found[wanted < len(w["token"]) - 1]


def gradient(w: Weights, known: np.ndarray, wanted: np.ndarray) -> Weights:
    """The gradient of the mean surprise at the wanted classes."""
    step = wanted.shape[1]
    every, (x, last, query, key, value, heed) = _states(w, known, step)
    order, state, cuts, group, member, groups, within = _wanted(w, every, wanted.ravel())
    for chance, right in ((groups, group), (within, member)):
        chance.ravel()[np.arange(0, chance.size, chance.shape[1]) + right] -= 1
    d_found = groups @ np.ascontiguousarray(w["group"][:-1].T)
    d_output, back = np.zeros_like(w["output"]), np.ascontiguousarray(w["output"][:, :-1].transpose(0, 2, 1))
    for g in np.flatnonzero(np.diff(cuts)).tolist():
        rows = slice(cuts[g], cuts[g + 1])
        d_found[rows] += within[rows] @ back[g]
        np.matmul(state[rows].T, within[rows], out=d_output[g])
    d_state = np.zeros((len(every), WIDTH), x.dtype)
    d_state[order] = d_found
    d_state = d_state.reshape(last.shape)
    d_heed = d_state @ np.ascontiguousarray(value.transpose(0, 2, 1))
    d_heed -= (d_heed * heed) @ np.ones((CONTEXT, 1), np.float32)
    d_heed *= heed
    d_value = np.ascontiguousarray(heed.transpose(0, 2, 1)) @ d_state
    d_query, d_key = d_heed @ key, np.ascontiguousarray(d_heed.transpose(0, 2, 1)) @ query

    def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.reshape(-1, a.shape[-1]).T @ b.reshape(-1, b.shape[-1])

    d_x = (d_value.reshape(-1, WIDTH) @ w["value"].T + d_key.reshape(-1, WIDTH) @ w["key"].T).reshape(x.shape)
    d_x[:, -step:] += d_state + (d_query.reshape(-1, WIDTH) @ (w["query"].T * np.float32(WIDTH**-0.5))).reshape(last.shape)
    tokens = known.ravel()
    by_token = np.argsort(tokens, kind="stable")
    tokens = tokens[by_token]
    starts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
    d_token = np.zeros_like(w["token"])
    d_token[tokens[starts]] = np.add.reduceat(d_x.reshape(-1, WIDTH).take(by_token, axis=0), starts)
    slopes = {
        "token": d_token,
        "place": d_x.sum(axis=0),
        "query": product(last, d_query) * np.float32(WIDTH**-0.5),
        "key": product(x, d_key),
        "value": product(x, d_value),
        "group": state.T @ groups,
        "output": d_output,
    }
    return {k: v * np.float32(1 / max(len(order), 1)) for k, v in slopes.items()}


class Learner:
    """Weights that follow the gradient, each at a pace set by its own past gradients (Adam)."""

    def __init__(self, weights: Weights) -> None:
        self.weights = {k: v.copy() for k, v in weights.items()}
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}
        self.steps = 0

    def learn(self, known: np.ndarray, wanted: np.ndarray) -> None:
        self.steps += 1
        scale = (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, g in gradient(self.weights, known, wanted).items():
            mean, square = self.mean[name], self.square[name]
            mean += np.float32(0.1) * (g - mean)
            square += np.float32(0.01) * (g * g - square)
            self.weights[name] -= np.float32(RATE * scale) * mean / (np.sqrt(square) + np.float32(1e-6))

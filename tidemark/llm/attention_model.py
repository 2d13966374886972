"""A small causal self-attention model over classes of subword ids, trained and run in numpy.

Frequent ids are classes of their own and the others share classes by frequency. The model
predicts the class of the next id from a window of classes; the id itself is then drawn by its
share in the class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

Weights = dict[str, np.ndarray]


def id_classes(counts: np.ndarray, single: int, shared: int) -> np.ndarray:
    """Class of every id: the `single` most frequent ids alone, the others in `shared` classes of like frequency."""
    order = np.argsort(-counts, kind="stable")
    classes = np.empty(len(counts), np.int32)
    classes[order[:single]] = np.arange(single)
    rest = order[single:]
    mass = np.cumsum(counts[rest] + 1e-3)
    classes[rest] = single + np.minimum(shared - 1, (mass / mass[-1] * shared).astype(np.int32))
    return classes


def windows(lengths: np.ndarray, window: int, context: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows over sequences laid end to end: positions, and which of them are scored.

    Each window begins `window - context` positions after the one before. Every position is scored
    in exactly one window and, except near the start of its sequence, sees at least `context` others
    before it. Positions beyond a sequence's end are not scored.
    """
    step = window - context
    count = np.maximum(1, -(-(lengths - context) // step))
    sequence = np.repeat(np.arange(len(lengths)), count)
    number = np.arange(len(sequence)) - np.repeat(np.cumsum(count) - count, count)
    within = number[:, None] * step + np.arange(window)
    scored = (within < lengths[sequence, None]) & ((number[:, None] == 0) | (np.arange(window) >= context))
    begins = np.cumsum(lengths) - lengths
    return begins[sequence, None] + np.minimum(within, lengths[sequence, None] - 1), scored


def new_weights(classes: int, window: int, width: int, seed: int = 7) -> Weights:
    draw = np.random.default_rng(seed)
    shapes = {
        "embed": (classes, width),
        "place": (window, width),
        "query": (width, width),
        "key": (width, width),
        "value": (width, width),
        "join": (width, width),
        "up": (width, 2 * width),
        "down": (2 * width, width),
        "out": (width, classes),
        "bias": (classes,),
    }
    scale = {"embed": 0.5, "place": 0.1, "bias": 0.0}
    return {k: (draw.normal(size=s) * scale.get(k, s[0] ** -0.5)).astype("f4") for k, s in shapes.items()}


def _forward(w: Weights, seen: np.ndarray) -> tuple[np.ndarray, ...]:
    x = w["embed"][seen] + w["place"]
    q, k, v = (x @ w[name] for name in ("query", "key", "value"))
    width = x.shape[2]
    bound = (60 / width**0.5) ** 0.5  # keeps the exponents below within 60
    q, k = np.clip(q, -bound, bound), np.clip(k, -bound, bound)
    attention = (q * np.float32(width**-0.5)) @ k.transpose(0, 2, 1)
    np.exp(attention, out=attention)
    attention *= np.tri(seen.shape[1], dtype="f4")
    total = attention.sum(2, keepdims=True)
    mixed = attention @ v / total
    h = x + mixed @ w["join"]
    inner = np.maximum(h @ w["up"], 0)
    final = h + inner @ w["down"]
    return x, q, k, v, attention, total, mixed, h, inner, final


def log_probabilities(w: Weights, seen: np.ndarray, following: np.ndarray, scored: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of the following class at every scored position, window by window."""
    final = _forward(w, seen)[-1][scored]
    logits = final @ w["out"]
    logits += w["bias"]
    chosen = logits[np.arange(len(logits)), following[scored]]
    highest = float(logits.max(initial=0.0))
    if highest > 60:  # else the sums below stay within single precision
        logits -= highest - 60
        chosen = chosen - (highest - 60)
    np.exp(logits, out=logits)
    return chosen - np.log(np.maximum(logits.sum(1), 1e-30))


def flat(a: np.ndarray) -> np.ndarray:
    return a.reshape(-1, a.shape[-1])


def _gradients(w: Weights, seen: np.ndarray, following: np.ndarray, scored: np.ndarray) -> Weights:
    x, q, k, v, attention, total, mixed, h, inner, final = _forward(w, seen)
    attention /= total
    scale = x.shape[2] ** -0.5
    logits = final[scored] @ w["out"] + w["bias"]
    p = np.exp(logits - logits.max(1, keepdims=True))
    p /= p.sum(1, keepdims=True)
    p[np.arange(len(p)), following[scored]] -= 1
    p /= max(1, len(p))
    g = {"out": final[scored].T @ p, "bias": p.sum(0)}
    d_final = np.zeros_like(final)
    d_final[scored] = p @ w["out"].T
    d_inner = (d_final @ w["down"].T) * (inner > 0)
    g["down"], g["up"] = flat(inner).T @ flat(d_final), flat(h).T @ flat(d_inner)
    d_h = d_final + d_inner @ w["up"].T
    g["join"] = flat(mixed).T @ flat(d_h)
    d_mixed = d_h @ w["join"].T
    d_v = attention.transpose(0, 2, 1) @ d_mixed
    d_attention = d_mixed @ v.transpose(0, 2, 1)
    d_scores = attention * (d_attention - (d_attention * attention).sum(2, keepdims=True)) * scale
    d_q, d_k = d_scores @ k, d_scores.transpose(0, 2, 1) @ q
    d_x = d_h + d_q @ w["query"].T + d_k @ w["key"].T + d_v @ w["value"].T
    g |= {name: flat(x).T @ flat(d) for name, d in (("query", d_q), ("key", d_k), ("value", d_v))}
    g["place"] = d_x.sum(0)
    at, classes = seen.ravel(), len(w["embed"])
    g["embed"] = np.stack([np.bincount(at, d, classes) for d in flat(d_x).T], 1).astype("f4")
    return g


def batches(
    classes: np.ndarray, lengths: np.ndarray, window: int, context: int, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Seen classes, following classes, scored positions and their places, for sequences that begin with a mark.

    `lengths` count the classes that follow another one in their sequence.
    """
    begin = 0
    for first in range(0, len(lengths), 500):  # places take eight times the memory of the classes
        part = lengths[first : first + 500]
        at, scored = windows(part, window, context)
        at += begin + np.searchsorted(np.cumsum(part), at, side="right")  # a sequence holds one class more than it has to predict
        begin += int(part.sum()) + len(part)
        for k in range(0, len(at), size):
            seen = at[k : k + size]
            yield classes[seen], classes[seen + 1], scored[k : k + size], seen[scored[k : k + size]]


def train(
    w: Weights, classes: np.ndarray, lengths: np.ndarray, context: int, rounds: int = 1, rate: float = 3e-3, size: int = 32
) -> Weights:
    """Weights after `rounds` passes of Adam over the sequences, the step falling to a tenth."""
    window = len(w["place"])
    given = [part[:3] for part in batches(classes, lengths, window, 0, 1 << 40)]
    if not given:
        return w
    seen, following, scored = (np.concatenate(parts) for parts in zip(*given, strict=True))
    w = {k: v.copy() for k, v in w.items()}
    mean = {k: np.zeros_like(v) for k, v in w.items()}
    spread = {k: np.zeros_like(v) for k, v in w.items()}
    draw, step, total = np.random.default_rng(11), 0, rounds * -(-len(seen) // size)
    for _ in range(rounds):
        order = draw.permutation(len(seen))
        for k in range(0, len(order), size):
            rows = order[k : k + size]
            step += 1
            now = rate * (1 - 0.9 * step / total) * min(1.0, step / 20)
            for name, g in _gradients(w, seen[rows], following[rows], scored[rows]).items():
                mean[name] += 0.1 * (g - mean[name])
                spread[name] += 0.01 * (g * g - spread[name])
                unbiased = mean[name] / (1 - 0.9**step), spread[name] / (1 - 0.99**step)
                w[name] -= (now * unbiased[0] / (np.sqrt(unbiased[1]) + 1e-8)).astype("f4")
    return w

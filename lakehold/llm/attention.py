"""A small causal self-attention model over subword ids, in numpy.

One head attends over a short window. The next id is predicted as its class, from the
attended context, times its share within the class. Classes are clusters of ids that follow
the same ids, so the output stays small whatever the vocabulary.

Training needs three things of the texts: how often each id occurs, which frequent ids it
follows, and the texts themselves. Each can be taken part by part and combined: the counts by
adding them, the weights by averaging those that different parts have learned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Ids are clustered by which of so many frequent ids they follow.
COMMON = 64


@dataclass
class AttentionModel:
    """Weights by place in ``ids``, the sorted subword ids known; others share the last row.

    A row of ``weights["rows"]`` holds an id's query, key, value and own vector."""

    ids: np.ndarray
    group: np.ndarray
    log_share: np.ndarray
    weights: dict[str, np.ndarray]
    half: int

    def places(self, ids: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        return np.where(self.ids[at] == ids, at, len(self.ids))

    def log_probabilities(self, places: np.ndarray, texts: np.ndarray, end: int, batch: int = 1024) -> np.ndarray:
        """Natural log probability of each id given those before it in its text.

        ``texts`` numbers the text of each place; ``end`` is the place of the mark that ends
        every text and also stands before its first id. Windows overlap by half: each scores
        its second half, with the first as context."""
        n, half = len(places), self.half
        out = np.empty(n, np.float32)
        # Windows take many times the room of the ids, so only a batch of them is laid out at a time.
        for i in range(0, n, batch * half):
            stop, start = min(n, i + batch * half), max(0, i - half)
            blocks = -(-(stop - i) // half)
            before = places[max(0, start - 1) : stop - 1]
            owner = texts[max(0, start - 1) : stop]
            if start == 0:
                before, owner = np.append(end, before), np.append(-1, owner)
            inputs, owners = np.full((blocks + 1) * half, end), np.full((blocks + 1) * half, -1)
            here = slice(start - i + half, stop - i + half)
            inputs[here] = np.where(owner[1:] == owner[:-1], before, end)
            owners[here] = owner[1:]
            inputs, owners = inputs.reshape(-1, half), owners.reshape(-1, half)
            seen = np.concatenate([inputs[:-1], inputs[1:]], axis=1)
            logits = forward(self.weights, seen, np.concatenate([owners[:-1], owners[1:]], axis=1), half)[0]
            flat = logits.reshape(blocks * half, -1)[: stop - i]
            chosen = flat[np.arange(stop - i), self.group[places[i:stop]]]
            out[i:stop] = chosen - np.log(np.exp(flat).sum(axis=1)) + self.log_share[places[i:stop]]
        return out


def forward(w: dict[str, np.ndarray], seen: np.ndarray, owners: np.ndarray, skip: int):
    """Class logits for the positions of each window from ``skip`` on, and what led to them.

    A position attends to itself and to earlier ones of the same text."""
    size, width = seen.shape[1], len(w["out"])
    q, k, v, own = np.split(w["rows"][seen], 4, axis=2)
    apart = np.arange(skip, size)[:, None] - np.arange(size)
    near = np.matmul(q[:, skip:], k.transpose(0, 2, 1))
    near /= np.float32(np.sqrt(width))
    near += np.where(apart < 0, np.float32(-np.inf), w["distance"][np.maximum(apart, 0)])
    np.exp(np.minimum(near, 30, out=near), out=near)
    mixed = np.flatnonzero(owners[:, 0] != owners[:, -1])
    near[mixed] *= owners[mixed, skip:, None] == owners[mixed, None, :]
    near /= np.einsum("bqk->bq", near)[:, :, None]
    state = np.matmul(near, v)
    state += own[:, skip:]
    logits = state.reshape(-1, width) @ w["out"]
    logits += w["prior"]
    return np.minimum(logits, 60, out=logits), (q, k, v, near, state, apart)


def gradients(w: dict[str, np.ndarray], seen: np.ndarray, owners: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The places in ``seen``, and gradients of the mean negative log likelihood of ``target``
    classes; those of ``rows`` are for these places only."""
    error, (q, k, v, near, state, apart) = forward(w, seen, owners, 0)
    width, scale = q.shape[2], np.float32(np.sqrt(q.shape[2]))
    np.exp(error, out=error)
    error /= np.einsum("ij->i", error)[:, None] * np.float32(target.size)
    error[np.arange(target.size), target.reshape(-1)] -= np.float32(1 / target.size)
    up = (error @ w["out"].T).reshape(state.shape)
    pull = np.matmul(up, v.transpose(0, 2, 1))
    pull -= np.einsum("bqk,bqk->bq", near, pull)[:, :, None]
    pull *= near
    rows = np.concatenate([np.matmul(pull, k) / scale, np.matmul(pull.transpose(0, 2, 1), q) / scale, np.matmul(near.transpose(0, 2, 1), up), up], axis=2)
    out = {"out": state.reshape(-1, width).T @ error, "prior": error.sum(axis=0)}
    out["distance"] = np.bincount(np.maximum(apart, 0).reshape(-1), pull.sum(axis=0).reshape(-1), len(w["distance"])).astype(np.float32)
    used, at = np.unique(seen.reshape(-1), return_inverse=True)
    cells = (at[:, None] * (4 * width) + np.arange(4 * width)).reshape(-1)
    out["rows"] = np.zeros((len(used), 4 * width), np.float32)
    np.add.at(out["rows"].reshape(-1), cells, rows.reshape(-1))
    return used, out


def most_common(counts: np.ndarray) -> np.ndarray:
    """For each place its column among the most frequent ones, or -1."""
    column = np.full(len(counts), -1)
    common = np.argsort(-counts, kind="stable")[:COMMON]
    column[common] = np.arange(len(common))
    return column


def follow_counts(places: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a place and the frequent one before it, as place * COMMON + column, and their counts."""
    before = column[places[:-1]]
    return np.unique((places[1:] * COMMON + before)[before >= 0], return_counts=True)


def classes_of(follows: np.ndarray, weight: np.ndarray, count: int) -> np.ndarray:
    """Cluster ids by which of the most frequent ids they follow."""
    n = len(weight)
    points = np.sqrt(follows / np.maximum(follows.sum(axis=1, keepdims=True), 1))
    group = np.full(n, 0)
    alone = np.argsort(-weight, kind="stable")[: count // 2]
    rest = np.setdiff1d(np.arange(n), alone)
    if len(rest):
        picks = max(1, min(count - len(alone), len(rest)))
        centres = points[rest[np.argsort(-weight[rest], kind="stable")[:picks]]]
        for _ in range(8):
            group[rest] = np.argmax(points[rest] @ centres.T, axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, group[rest], points[rest] * weight[rest, None])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    group[rest] += len(alone)
    group[alone] = np.arange(len(alone))
    return group


def untrained(
    known: np.ndarray, times: np.ndarray, follows: np.ndarray, vocabulary: int, classes: int = 64, width: int = 16, half: int = 8, seed: int = 0
) -> AttentionModel:
    """A model before training. ``known`` are the sorted ids of the texts and ``times`` their
    counts; ``follows`` counts, by place and column, the frequent ids before each."""
    rng = np.random.default_rng(seed)
    n = len(known) + 1
    group = classes_of(follows, np.append(times, 0).astype(np.float32), classes)
    # Unknown ids share the last row; its class gives each of them an equal part.
    counts = np.append(times, 0) + 0.1
    counts[-1] = 0.1 * max(1, vocabulary - len(known))
    log_share = np.log(counts / np.bincount(group, counts)[group])
    log_share[-1] -= np.log(max(1, vocabulary - len(known)))
    prior = np.log(np.bincount(group[:-1], times, group.max() + 1) + 1)
    weights = {
        "rows": rng.normal(0, 0.1, (n, 4 * width)).astype(np.float32),
        "out": rng.normal(0, 0.1, (width, group.max() + 1)).astype(np.float32),
        "prior": (prior - prior.max()).astype(np.float32),
        "distance": np.zeros(2 * half, np.float32),
    }
    return AttentionModel(known, group, log_share.astype(np.float32), weights, half)


def learn(model: AttentionModel, places: np.ndarray, end: int, passes: int = 1, rate: float = 0.2, batch: int = 256, seed: int = 0) -> dict[str, np.ndarray]:
    """The model's weights after ``passes`` over all of ``places``, texts that each end with ``end``."""
    rng = np.random.default_rng(seed)
    weights = {k: x.copy() for k, x in model.weights.items()}
    square = {k: np.full_like(x, 1e-8) for k, x in weights.items()}
    size = 2 * model.half
    windows = -(-len(places) // size)
    # The last window is filled up with ends.
    stream = np.full(windows * size + 1, end)
    stream[1 : len(places) + 1] = places
    owner = np.cumsum(stream[:-1] == end).reshape(-1, size)
    before, target = stream[:-1].reshape(-1, size), model.group[stream[1:]].reshape(-1, size)
    steps, step = passes * -(-windows // batch), 0
    for _ in range(passes):
        order = rng.permutation(windows)
        for i in range(0, windows, batch):
            at = order[i : i + batch]
            used, found = gradients(weights, before[at], owner[at], target[at])
            now = np.float32(rate * (1 - step / steps))
            for k, g in found.items():
                rows = used if k == "rows" else slice(None)
                square[k][rows] += g * g
                weights[k][rows] -= now * g / np.sqrt(square[k][rows])
            step += 1
    return weights


def fit(texts: list[np.ndarray], vocabulary: int, end_id: int, classes: int = 64, steps: int = 600, batch: int = 256) -> AttentionModel:
    """Train on the subword ids of texts in memory, each ending with ``end_id``, for ``steps`` at least."""
    known, places, times = np.unique(np.concatenate([*texts, [end_id]]), return_inverse=True, return_counts=True)
    follows = np.zeros((len(known) + 1, COMMON), np.float32)
    pairs, n = follow_counts(places, most_common(times))
    follows.reshape(-1)[pairs] = n
    model = untrained(known, times, follows, vocabulary, classes)
    each = -(-len(places) // (2 * model.half * batch))
    model.weights = learn(model, places, int(np.searchsorted(known, end_id)), -(-steps // each), batch=batch)
    return model

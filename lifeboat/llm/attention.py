"""A small causal self-attention model in NumPy: one layer over the most frequent subwords.

The model predicts the next subword from up to 32 before it, in two steps: first a group of 64 subwords, then one
of the group; all rare subwords share one number. Texts are read in windows of 32
inputs that overlap by half: each scores 16 subwords, so every subword is scored once with at least 16 before it
where the text has them. Windows of many texts form one batch; a mask hides later inputs and other texts.
"""

from __future__ import annotations

import numpy as np

CONTEXT, STRIDE = 32, 16
WIDTH, HIDDEN = 16, 32
GROUP = 64
#: Windows whose attention fits a core's cache.
BLOCK = 64
#: Added to the scores of each place: hides the inputs after it.
_LATER = np.where(np.arange(CONTEXT)[None, :] > np.arange(CONTEXT - STRIDE, CONTEXT)[:, None], -np.inf, 0).astype(np.float32)
_ONES = np.ones((CONTEXT, 1), np.float32)


def windows(begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows over texts that lie one after another in a stream, each behind a start mark at ``begin``.

    Returns the text and the first input's place of each window, how many of its inputs lie before the text, and
    how many subwords it scores.
    """
    count = -(-size // STRIDE)
    text = np.repeat(np.arange(len(size)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    before = np.where(nth == 0, CONTEXT - STRIDE, 0)
    return text, begin[text] + (nth - 1) * STRIDE, before, np.minimum(size[text] - nth * STRIDE, STRIDE)


def _log_share(logits: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Log of each column's softmax at its own row. Overwrites the logits."""
    logits -= logits.max(0)
    picked = logits[own, np.arange(len(own))]
    np.exp(logits, out=logits)
    return picked - np.log(logits.sum(0))


def _error(logits: np.ndarray, own: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Gradient of the weighted log-loss by the logits. Overwrites the logits."""
    logits -= logits.max(0)
    np.exp(logits, out=logits)
    logits *= weight / logits.sum(0)
    logits[own, np.arange(len(own))] -= weight
    return logits


def _times(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``x @ weights`` as one product instead of one for each window."""
    return (x.reshape(-1, x.shape[-1]) @ weights).reshape(*x.shape[:-1], -1)


def _logits(weights: np.ndarray, bias: np.ndarray, y: np.ndarray) -> np.ndarray:
    """One column for each column of ``y``: sums over a softmax's choices then run along whole rows, which is much faster."""
    out = weights.T @ y
    out += bias[:, None]
    return out


class Attention:
    """Numbers from 0 to groups * GROUP - 1 are subwords by frequency; the next one stands for all others."""

    def __init__(self, groups: int = 64, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.rare = groups * GROUP
        shapes = {"embed": (self.rare + 1, WIDTH), "place": (CONTEXT, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
                  "up": (WIDTH, HIDDEN), "down": (HIDDEN, WIDTH), "group": (WIDTH, groups + 1), "group_bias": (groups + 1,),
                  "member": (groups, WIDTH, GROUP), "member_bias": (groups, GROUP)}
        self.w = {k: (rng.standard_normal(s) * (0.0 if "bias" in k else 0.2)).astype(np.float32) for k, s in shapes.items()}

    def _forward(self, inputs: np.ndarray, before: np.ndarray) -> dict[str, np.ndarray]:
        w = self.w
        x = w["embed"].take(inputs, 0)
        x += w["place"]
        own = np.ascontiguousarray(x[:, CONTEXT - STRIDE :])
        q, k, v = _times(own, w["query"] * np.float32(WIDTH**-0.5)), _times(x, w["key"]), _times(x, w["value"])
        score = q @ k.transpose(0, 2, 1)
        score += _LATER
        score[before > 0, :, : CONTEXT - STRIDE] = -np.inf
        score -= score.max(2, keepdims=True)
        np.exp(score, out=score)
        score /= _times(score, _ONES)
        z = score @ v
        z += own
        h = _times(z, w["up"])
        np.maximum(h, 0, out=h)
        y = _times(h, w["down"])
        y += z
        return {"x": x, "own": own, "q": q, "k": k, "v": v, "a": score, "z": z, "h": h, "y": np.ascontiguousarray(y.reshape(-1, WIDTH).T)}

    def _members(self, targets: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
        """The targets' places ordered by group, and each group's part of them."""
        group = (targets // GROUP).astype(np.int16)
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(len(self.w["member"]) + 1)).tolist()
        return order[: cuts[-1]], [(g, slice(a, b)) for g, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]

    def log_probs(self, inputs: np.ndarray, before: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log-probability of each target."""
        blocks = [slice(i, i + BLOCK) for i in range(0, len(inputs), BLOCK)]
        w, y, t = self.w, np.concatenate([self._forward(inputs[b], before[b])["y"] for b in blocks], 1), targets.ravel()
        out = _log_share(_logits(w["group"], w["group_bias"], y), t // GROUP)
        order, parts = self._members(t)
        y, own, found = y.take(order, 1), t[order] % GROUP, np.empty(len(order), np.float32)
        for g, part in parts:
            found[part] = _log_share(_logits(w["member"][g], w["member_bias"][g], y[:, part]), own[part])
        out[order] += found
        return out.reshape(targets.shape)

    def gradient(self, inputs: np.ndarray, before: np.ndarray, targets: np.ndarray, counted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log-loss of the counted targets."""
        w, f = self.w, self._forward(inputs, before)
        flat = lambda t: t.reshape(-1, t.shape[-1])
        y, t, weight = f["y"], targets.ravel(), (counted / counted.sum()).astype(np.float32).ravel()
        p = _error(_logits(w["group"], w["group_bias"], y), t // GROUP, weight)
        g = {"group": y @ p.T, "group_bias": p.sum(1), "member": np.zeros_like(w["member"]), "member_bias": np.zeros_like(w["member_bias"])}
        dy = w["group"] @ p
        order, parts = self._members(t)
        y, own, weight, more = y.take(order, 1), t[order] % GROUP, weight[order], np.empty((WIDTH, len(order)), np.float32)
        for k, part in parts:
            p = _error(_logits(w["member"][k], w["member_bias"][k], y[:, part]), own[part], weight[part])
            g["member"][k], g["member_bias"][k] = y[:, part] @ p.T, p.sum(1)
            more[:, part] = w["member"][k] @ p
        dy = np.ascontiguousarray(dy.T)
        dy[order] += more.T
        dy = dy.reshape(f["z"].shape)
        dh = _times(dy, w["down"].T) * (f["h"] > 0)
        g["down"], g["up"] = flat(f["h"]).T @ flat(dy), flat(f["z"]).T @ flat(dh)
        dz = dy + _times(dh, w["up"].T)
        da = dz @ f["v"].transpose(0, 2, 1)
        da -= _times(da * f["a"], _ONES)
        ds = da * f["a"]
        dq, dk, dv = ds @ f["k"], ds.transpose(0, 2, 1) @ f["q"], f["a"].transpose(0, 2, 1) @ dz
        dq *= np.float32(WIDTH**-0.5)
        g["query"], g["key"], g["value"] = flat(f["own"]).T @ flat(dq), flat(f["x"]).T @ flat(dk), flat(f["x"]).T @ flat(dv)
        dx = _times(dk, w["key"].T) + _times(dv, w["value"].T)
        dx[:, CONTEXT - STRIDE :] += dz + _times(dq, w["query"].T)
        g["place"], g["embed"] = dx.sum(0), np.zeros_like(w["embed"])
        order = np.argsort(inputs, axis=None)
        used, first = np.unique(inputs.ravel()[order], return_index=True)
        g["embed"][used] = np.add.reduceat(flat(dx)[order], first)
        return g


class Adam:
    """Learns with falling steps along the gradient, each scaled by the weight's own past gradients.

    ``state`` holds all weights, both averages of their gradients and the number of steps in one vector. The network's
    weights are views of it, so setting its values sets them too.
    """

    def __init__(self, network: Attention):
        self.network, size = network, sum(x.size for x in network.w.values())
        self.state = np.zeros(3 * size + 1, np.float32)
        self.weights, self.mean, self.square = self.state[:-1].reshape(3, size)
        self.weights[:] = np.concatenate([x.ravel() for x in network.w.values()])
        cuts = np.cumsum([x.size for x in network.w.values()])[:-1]
        network.w = {k: part.reshape(x.shape) for (k, x), part in zip(network.w.items(), np.split(self.weights, cuts))}

    def learn(self, inputs: np.ndarray, before: np.ndarray, targets: np.ndarray, counted: np.ndarray, rate: float) -> None:
        found = self.network.gradient(inputs, before, targets, counted)
        g = np.concatenate([found[k].ravel() for k in self.network.w])
        self.state[-1] += 1
        n = float(self.state[-1])
        self.mean += np.float32(0.1) * (g - self.mean)
        self.square += np.float32(0.01) * (g * g - self.square)
        self.weights -= np.float32(rate / (1 - 0.9**n)) * self.mean / (np.sqrt(self.square / np.float32(1 - 0.99**n)) + np.float32(1e-8))


def gather(stream: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs and targets of windows; places outside the stream give its nearest end, which the masks hide."""
    at = first[:, None] + np.arange(CONTEXT + 1)
    all_ = stream[np.clip(at, 0, len(stream) - 1)]
    return all_[:, :CONTEXT], all_[:, CONTEXT - STRIDE + 1 :]

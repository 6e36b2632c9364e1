"""A character tagger in numpy: bidirectional LSTM with CRF transitions, for short windows of text."""

from __future__ import annotations

import numpy as np

CODES = 129  # ASCII, and one code for every other character


def encode(text: str) -> np.ndarray:
    """One code per character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(points, CODES - 1).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Tags each character; parameters are float32 arrays by name."""

    def __init__(self, tags: int, hidden: int = 24, embedding: int = 12, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.hidden = hidden
        self.p = {"chars": draw(CODES, embedding) * 4, "out": draw(2 * hidden, tags), "bias": np.zeros(tags, np.float32)}
        self.p["steps"] = np.zeros((tags, tags), np.float32)
        for side in "fb":
            self.p[f"in_{side}"] = draw(embedding, 4 * hidden)
            self.p[f"rec_{side}"] = draw(hidden, 4 * hidden)
            self.p[f"gate_{side}"] = np.repeat(np.float32([0, 1, 0, 0]), hidden)

    def _run(self, x: np.ndarray, side: str, keep: list | None) -> np.ndarray:
        """States of one direction over (time, batch, embedding)."""
        h = c = np.zeros((x.shape[1], self.hidden), np.float32)
        pre = x @ self.p[f"in_{side}"] + self.p[f"gate_{side}"]
        out = np.empty((*x.shape[:2], self.hidden), np.float32)
        for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
            z = pre[t] + h @ self.p[f"rec_{side}"]
            i, f, o = np.split(_sigmoid(z[:, : 3 * self.hidden]), 3, axis=1)
            g = np.tanh(z[:, 3 * self.hidden :])
            before, last = c, h
            c = f * c + i * g
            tanh_c = np.tanh(c)
            h = o * tanh_c
            out[t] = h
            if keep is not None:
                keep.append((t, i, f, o, g, before, tanh_c, last))
        return out

    def scores(self, codes: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Tag scores over (time, batch, tag) of windows given as (batch, time) codes."""
        x = self.p["chars"][codes.T]
        states = []
        for side in "fb":
            steps = None if keep is None else keep.setdefault(side, [])
            states.append(self._run(x, side, steps))
        h = np.concatenate(states, axis=2)
        if keep is not None:
            keep |= {"x": x, "h": h}
        return h @ self.p["out"] + self.p["bias"]

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window, as (batch, time)."""
        scores = self.scores(codes)
        best, back = scores[0], []
        for row in scores[1:]:
            paths = best[:, :, None] + self.p["steps"]
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + row
        tags = [best.argmax(axis=1)]
        for step in reversed(back):
            tags.append(step[np.arange(len(step)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tag sequences and its gradients."""
        keep: dict = {}
        scores, n, steps = self.scores(codes, keep), len(codes), self.p["steps"]
        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for row in scores[1:]:
            ahead.append(_log_sum(ahead[-1][:, :, None] + steps, 1) + row)
        for row in scores[:0:-1]:
            behind.append(_log_sum(steps + (row + behind[-1])[:, None, :], 2))
        behind = behind[::-1]
        total = _log_sum(ahead[-1], 1)
        gold, rows = tags.T, np.arange(n)
        d_scores = np.exp(np.stack(ahead) + np.stack(behind) - total[:, None])
        d_steps = np.zeros_like(steps)
        loss = total.sum()
        for t in range(len(scores)):
            d_scores[t, rows, gold[t]] -= 1
            loss -= scores[t, rows, gold[t]].sum()
            if t:
                pair = ahead[t - 1][:, :, None] + steps + (scores[t] + behind[t])[:, None, :] - total[:, None, None]
                d_steps += np.exp(pair).sum(axis=0)
                np.subtract.at(d_steps, (gold[t - 1], gold[t]), 1)
                loss -= steps[gold[t - 1], gold[t]].sum()
        flat = lambda a: a.reshape(-1, a.shape[-1])
        grads = {"steps": d_steps, "out": flat(keep["h"]).T @ flat(d_scores), "bias": flat(d_scores).sum(axis=0)}
        d_h = d_scores @ self.p["out"].T
        d_x = np.zeros_like(keep["x"])
        for side, own in (("f", d_h[:, :, : self.hidden]), ("b", d_h[:, :, self.hidden :])):
            later_h = later_c = np.zeros((n, self.hidden), np.float32)
            d_pre = np.empty((*own.shape[:2], 4 * self.hidden), np.float32)
            rec = np.zeros_like(self.p[f"rec_{side}"])
            for t, i, f, o, g, before, tanh_c, last in reversed(keep[side]):
                dh = own[t] + later_h
                dc = later_c + dh * o * (1 - tanh_c**2)
                d_pre[t] = np.concatenate(
                    [dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - g**2)], 1
                )
                later_c, later_h = dc * f, d_pre[t] @ self.p[f"rec_{side}"].T
                rec += last.T @ d_pre[t]
            grads |= {f"rec_{side}": rec, f"gate_{side}": flat(d_pre).sum(axis=0)}
            grads[f"in_{side}"] = flat(keep["x"]).T @ flat(d_pre)
            d_x += d_pre @ self.p[f"in_{side}"].T
        grads["chars"] = np.zeros_like(self.p["chars"])
        np.add.at(grads["chars"], codes.T, d_x)
        return float(loss) / n, {k: g / n for k, g in grads.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 250, batch: int = 64, rate: float = 0.01) -> None:
        """Adam over random batches, with a rate that falls to zero."""
        rng = np.random.default_rng(1)
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(codes), batch)
            _, grads = self.gradients(codes[rows], tags[rows])
            size = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
            for k, g in grads.items():
                g = g * min(1.0, 5.0 / max(size, 1e-9))
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                way = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                self.p[k] = (self.p[k] - rate * (1 - step / steps) * way).astype(np.float32)

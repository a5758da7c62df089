"""Small linear models fitted with numpy on a bounded sample."""

from __future__ import annotations

import numpy as np


def fit_margin(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine (squared hinge loss), both classes weighing the same."""
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    v, c = np.ones(x.shape[1], np.float32), np.float32(1)  # the bias counts as the weight of a constant feature
    for _ in range(20):  # power iteration: the largest curvature bounds the step
        out = weight * (x @ v + c)
        v, c = out @ x, out.sum()
        top = float(np.hypot(np.linalg.norm(v), c))
        v, c = v / max(top, 1e-12), c / max(top, 1e-12)
    rate = 1.0 / (2 * top + penalty)
    w = ahead = np.zeros(x.shape[1], np.float32)
    b = b_ahead = 0.0
    for i in range(steps):  # Nesterov's accelerated gradient
        push = 2 * weight * sign * np.maximum(0, 1 - sign * (x @ ahead + np.float32(b_ahead)))
        new = ahead - rate * (penalty * ahead - push @ x)
        b_new = b_ahead - rate * (penalty * b_ahead - float(push.sum()))
        ahead, b_ahead = new + i / (i + 3) * (new - w), b_new + i / (i + 3) * (b_new - b)
        w, b = new, b_new
    return w, b

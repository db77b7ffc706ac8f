"""Training utilities for small classifiers: bounded sampling of labelled documents and L-BFGS."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.llm.support.rows import text_or_empty
from topicmill.sources.scratch import materialize


def is_held_out(n_folds: int) -> Column:
    """Flag one in ``n_folds`` documents as held out, by id checksum. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the training sample size, which bound memory usage during fitting."""

    documents: int = 10_000
    text_bytes: int = 64 * 2**20
    lines: int = 250_000


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return a reproducible random sample with ``example`` (a numeric id), ``label`` and ``text``.

    Labels are (doc_id, label) rows. Null labels are ignored, and the maximum is used when an id has
    several. Documents are selected in hash order until one of the limits is reached.
    """
    doc_labels = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    selected = doc_labels.join(docs.select("doc_id"), "doc_id", "semi")
    selected = materialize(
        selected.orderBy(F.xxhash64("doc_id")).limit(limits.documents)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(selected), "doc_id"
    )
    texts = texts.selectExpr(
        "xxhash64(doc_id, text) AS example",
        "label",
        "text",
        "octet_length(text) AS size",
        "octet_length(text) - octet_length(replace(text, char(10))) + 1 AS lines",
    )
    within_limits = (F.col("size") <= limits.text_bytes) & (
        F.col("lines") <= limits.lines
    )
    texts = materialize(texts).filter(within_limits)

    # The document limit bounds the size of both this unpartitioned window and the broadcast.
    sizes = (
        texts.select("example", "size", "lines")
        .orderBy("example")
        .limit(limits.documents)
    )
    running_window = Window.orderBy("example")
    sizes = sizes.withColumns(
        {name: F.sum(name).over(running_window) for name in ("size", "lines")}
    )
    sample = texts.join(F.broadcast(sizes.filter(within_limits)), "example", "semi")
    return sample.select("example", "label", "text").distinct()


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_steps: int = 200,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a smooth function with L-BFGS. ``objective`` must return its value and gradient."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history = deque(maxlen=20)
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, history)
        for _ in range(40):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step = step / 2
        else:
            break
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        improvement = loss - new_loss
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * max(abs(loss), 1):
            break
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction

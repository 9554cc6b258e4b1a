"""Linear models over many classes, fitted in few passes over the training rows.

A calibrated SVM over many classes is a set of small two-sided problems: one for
every class and every fold that is held out.  They all read the same rows, so each
step of the solver is one pass over the table that returns the loss and gradient of
all of them.  The number of passes is that of the slowest problem, whatever the
number of classes and folds.  Logistic regressions take their steps in the same way.

Between two passes of a logistic regression, another one finds the direction of the next
step.  Every task solves Newton's equations on its own rows, and the mean of their answers
is taken (Wang et al., GIANT, 2018).  A step then costs two passes, but few steps are
needed, so little is sent to the driver, and the tasks do more than start and end.
"""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A problem is solved when its gradient is this small against the one at the start.
GRADIENT_TOL = 1e-4
MAX_PASSES = 1000
_MEMORY = 10
# A task's answer to Newton's equations may be off by this share; the next step makes up for it.
NEWTON_TOL = 0.1
MAX_NEWTON_STEPS = 100


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)


def minimise(evaluate: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], start: np.ndarray, scale: np.ndarray,
             tol: float = GRADIENT_TOL, max_passes: int = MAX_PASSES,
             solve: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> np.ndarray:
    """Minimises several smooth convex functions at once by L-BFGS, a row of ``start`` for each.

    ``evaluate`` returns the values and gradients of all functions at one point
    each; ``scale`` estimates the curvature along every coordinate.  A better
    estimate is ``solve``: it gets such points and a vector for each, and returns
    about what the inverse of the second derivatives makes of the vectors.  A function
    whose step was too long tries half of it in the next pass, while the others go on.
    With ``solve``, steps are Newton's, and only the length of the last one is remembered.
    """
    point = start
    value, gradient = evaluate(point)
    enough = tol * np.sqrt(_dot(gradient, gradient))
    steps: deque = deque(maxlen=_MEMORY if solve is None else 0)
    curvature, size = np.ones(len(start)), np.ones(len(start))
    direction, accepted = np.zeros_like(start), np.ones(len(start), dtype=bool)
    for _ in range(max_passes):
        left = np.sqrt(_dot(gradient, gradient)) > enough
        if not left.any():
            break
        downhill, kept = -gradient * (left & accepted)[:, None], []
        for moved, turned, weight in reversed(steps):
            a = weight * _dot(moved, downhill)
            downhill = downhill - a[:, None] * turned
            kept.append(a)
        if solve is None:
            downhill = downhill * curvature[:, None] / scale
        elif downhill.any():
            downhill = solve(point, downhill) * curvature[:, None]
        for (moved, turned, weight), a in zip(steps, reversed(kept)):
            downhill = downhill + (a - weight * _dot(turned, downhill))[:, None] * moved
        direction = np.where(accepted[:, None], downhill, direction) * left[:, None]
        size = np.where(accepted, 1.0, size / 2)
        trial = point + size[:, None] * direction
        new_value, new_gradient = evaluate(trial)
        slope = _dot(gradient, direction)
        accepted = new_value <= value + 1e-4 * size * slope
        moved = np.where(accepted[:, None], trial - point, 0.0)
        turned = np.where(accepted[:, None], new_gradient - gradient, 0.0)
        bend = _dot(moved, turned)
        curved = bend > 0
        steps.append((moved, turned, np.where(curved, 1 / np.where(curved, bend, 1), 0.0)))
        # How much longer the last step should have been.
        last = bend / np.where(curved, _dot(turned, turned / scale), 1) if solve is None else (
            -curvature * size**2 * slope / np.where(curved, bend, 1))
        curvature = np.where(curved, last, curvature)
        point, value = np.where(accepted[:, None], trial, point), np.where(accepted, new_value, value)
        gradient = np.where(accepted[:, None], new_gradient, gradient)
    return point


class _Vectors:
    """Sparse feature vectors of some rows, with a constant feature behind the others."""

    def __init__(self, batches: list[pa.RecordBatch], width: int):
        vectors = [b.column("features") for b in batches]
        self.column = np.concatenate([v.field("indices").flatten().to_numpy() for v in vectors])
        self.x = np.concatenate([v.field("values").flatten().to_numpy() for v in vectors])
        lengths = np.concatenate([np.diff(v.field("indices").offsets.to_numpy()) for v in vectors])
        self.n, self.width = len(lengths), width
        self.row = np.repeat(np.arange(self.n), lengths)
        self.label = np.concatenate([b.column("label_index").to_numpy() for b in batches]).astype(int)
        self.fold = np.concatenate([b.column("fold").to_numpy() for b in batches])

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """The products with each row of weights, as columns."""
        return np.column_stack([np.bincount(self.row, self.x * own[self.column], minlength=self.n) + own[-1] for own in weights])

    def added(self, pull: np.ndarray) -> np.ndarray:
        """For each column of ``pull``, the sum of all vectors, each times its value there."""
        return np.stack([np.append(np.bincount(self.column, self.x * own[self.row], minlength=self.width - 1), own.sum())
                         for own in np.ascontiguousarray(pull.T)])


def _added_up(rows: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of the arrays that ``task`` makes of each partition, in one pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = task(b for b in batches if b.num_rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(shape[0])), pa.ListArray.from_arrays(np.arange(shape[0] + 1) * shape[1], pa.array(total.ravel()))],
            names=["k", "total"])

    parts = rows.select("features", "label_index", "fold").mapInArrow(run, "k long, total array<double>")
    summed = parts.groupBy("k").agg(vector_to_array(Summarizer.sum(array_to_vector("total"))).alias("total")).toArrow()
    total = np.zeros(shape)
    if len(summed):
        total[summed.column("k").to_numpy()] = np.stack(summed.column("total").to_numpy())
    return total


def _losses(rows: DataFrame, weights: np.ndarray, loss: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Summed losses and their gradients, a row for each row of ``weights``, in one pass.

    ``loss`` gets the margins of some rows, a column for each row of weights,
    with their labels and folds; it returns the losses summed over the rows,
    and the derivative of the loss by every margin.
    """
    n, width = weights.shape
    sent = rows.sparkSession.sparkContext.broadcast(weights)

    def add_up(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        # The loss stands behind its gradient.
        total = np.zeros((n, width + 1))
        for batch in batches:
            vectors = _Vectors([batch], width)
            value, pull = loss(vectors.margins(sent.value), vectors.label, vectors.fold)
            total += np.column_stack((vectors.added(pull), value))
        return total

    total = _added_up(rows, add_up, (n, width + 1))
    sent.destroy()
    return total[:, -1], total[:, :-1]


def _newton(rows: DataFrame, weights: np.ndarray, wanted: np.ndarray, bend: Callable, penalty: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """About what the inverse second derivatives at ``weights`` make of ``wanted``, in one pass.

    ``wanted`` has a row for each function, which may join several rows of
    weights.  ``bend`` gets margins, labels and folds, and returns the second
    derivatives of the losses by every margin, and a function from changes of the
    margins to those of the first derivatives.  ``penalty`` is the second derivative
    of the penalty by every coordinate.

    Each partition stands for the whole table.  Where a feature is rarer in it,
    the missing curvature is filled in, so that no step gets too long.
    """
    n, width = weights.shape
    sent = rows.sparkSession.sparkContext.broadcast((weights, wanted))

    def solve(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        found = list(batches)
        if not found:
            return np.zeros((n, width))
        vectors, (at, target) = _Vectors(found, width), sent.value
        times = squares[-1] / vectors.n
        own = np.append(np.bincount(vectors.column, vectors.x**2, minlength=width - 1), vectors.n)
        second, turned = bend(vectors.margins(at), vectors.label, vectors.fold)
        mean = second.mean(axis=0)[:, None] + 1e-9
        filled = penalty + mean * np.maximum(squares - times * own, 0)
        curved = lambda v: (times * vectors.added(turned(vectors.margins(v.reshape(n, width)))) + filled * v.reshape(n, width)).reshape(v.shape)
        return conjugate_gradients(curved, target, (penalty + mean * squares).reshape(target.shape)).reshape(n, width) / times

    total = _added_up(rows, solve, (n, width))
    sent.destroy()
    return total.reshape(wanted.shape)


def conjugate_gradients(curved: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """For each row of ``wanted`` a vector that ``curved`` turns into about that row."""
    found, rest = np.zeros_like(wanted), wanted
    eased = rest / scale
    direction, size = eased, _dot(rest, eased)
    enough = NEWTON_TOL**2 * size
    for _ in range(MAX_NEWTON_STEPS):
        bent = curved(direction)
        along = _dot(direction, bent)
        left = (size > enough) & (along > 0)
        if not left.any():
            break
        step = np.where(left, size / np.where(left, along, 1), 0.0)[:, None]
        found, rest = found + step * direction, rest - step * bent
        eased = rest / scale
        last, size = size, np.where(left, _dot(rest, eased), 0.0)
        direction = eased * left[:, None] + np.where(left, size / np.where(left, last, 1), 0.0)[:, None] * direction
    return found


def _squares(rows: DataFrame) -> np.ndarray:
    """The sum of squares of every feature; the last, constant one is the intercept's."""
    found = rows.agg(Summarizer.normL2(F.col("features")).alias("norm"), F.count("*").alias("n")).first()
    return np.append(found["norm"].toArray() ** 2, found["n"])


def fit_squared_hinge(rows: DataFrame, problems: list[tuple[int, int]], cost: float = 1.0) -> np.ndarray:
    """Weights of one SVM per problem, the intercept last.

    ``rows`` has sparse ``features``, ``label_index`` and ``fold``; it is read
    once per pass, so it should be cached.  A problem ``(fold, class)`` tells the
    class from all others on the rows outside the fold.  Minimised is half the
    squared length of the weights plus ``cost`` times the sum of the squared
    hinge losses; the intercept counts as the weight of a constant feature.
    """
    held_out, targets = np.array(problems).T

    def loss(margins, label, fold):
        side = np.where(label[:, None] == targets, 1.0, -1.0)
        short = np.maximum(1 - side * margins, 0) * (fold[:, None] != held_out)
        return cost * (short**2).sum(axis=0), -2 * cost * side * short

    def bend(margins, label, fold):
        side = np.where(label[:, None] == targets, 1.0, -1.0)
        short = 2 * cost * (side * margins < 1) * (fold[:, None] != held_out)
        return short, lambda moved: short * moved

    def evaluate(weights):
        value, gradient = _losses(rows, weights, loss)
        return value + (weights**2).sum(axis=1) / 2, gradient + weights

    squares = _squares(rows)
    penalty = np.ones(len(squares))
    solve = lambda weights, wanted: _newton(rows, weights, wanted, bend, penalty, squares)
    return minimise(evaluate, np.zeros((len(problems), len(squares))), 1 + 2 * cost * squares, solve=solve)


def fit_logistic(rows: DataFrame, cost: tuple[float, float] = (1.0, 1.0), tol: float = 1e-6) -> np.ndarray:
    """Weights of a logistic regression over two classes: one row, the intercept last.

    Minimised is half the squared length of the weights, without the
    intercept, plus the log losses, which count as much as the ``cost`` of their class.
    """
    costs = np.array(cost, dtype=float)

    def loss(margins, label, fold):
        side, weight = np.where(label == 1, 1.0, -1.0)[:, None], costs[label][:, None]
        # The log loss and the probability of the wrong class, for margins of any size.
        wrong = np.logaddexp(0, -side * margins)
        return (weight * wrong).sum(axis=0), -weight * side * np.exp(-side * margins - wrong)

    def bend(margins, label, fold):
        counted = costs[label][:, None] * np.exp(-np.abs(margins) - 2 * np.logaddexp(0, -np.abs(margins)))
        return counted, lambda moved: counted * moved

    def evaluate(weights):
        value, gradient = _losses(rows, weights, loss)
        penalised = np.column_stack((weights[:, :-1], np.zeros(1)))
        return value + (penalised**2).sum(axis=1) / 2, gradient + penalised

    squares = _squares(rows)
    penalty = np.append(np.ones(len(squares) - 1), 0)
    # An even guess bends the loss by a quarter of the squares.
    scale = penalty + costs.mean() * squares / 4
    solve = lambda weights, wanted: _newton(rows, weights, wanted, bend, penalty, squares)
    return minimise(evaluate, np.zeros((1, len(squares))), scale, tol, solve=solve)


def fit_softmax(rows: DataFrame, n_classes: int, cost: float | np.ndarray = 1.0) -> np.ndarray:
    """Weights of a logistic regression over several classes, a row for each, the intercept last.

    Minimised is half the squared length of the weights, without the
    intercepts, plus ``cost`` times the sum of the log losses.  An array holds
    the cost of each class.
    """
    costs = np.broadcast_to(np.asarray(cost, dtype=float), n_classes)

    def shares_of(margins):
        shares = np.exp(margins - margins.max(axis=1, keepdims=True))
        return shares / shares.sum(axis=1, keepdims=True)

    def loss(margins, label, fold):
        shares = shares_of(margins)
        own = np.arange(n_classes) == label[:, None]
        weight = costs[label][:, None]
        return -(weight * np.log(np.maximum(shares, 1e-300) * own + ~own)).sum(axis=0), weight * (shares - own)

    def bend(margins, label, fold):
        shares, weight = shares_of(margins), costs[label][:, None]
        return weight * shares * (1 - shares), lambda moved: weight * shares * (moved - (shares * moved).sum(axis=1, keepdims=True))

    def evaluate(flat):
        weights = flat.reshape(n_classes, -1)
        value, gradient = _losses(rows, weights, loss)
        penalised = np.column_stack((weights[:, :-1], np.zeros(n_classes)))
        return np.array([value.sum() + (penalised**2).sum() / 2]), (gradient + penalised).reshape(1, -1)

    squares = _squares(rows)
    penalty = np.append(np.ones(len(squares) - 1), 0)
    # An even guess over all classes bends the loss by this share of the squares.
    scale = np.tile(penalty + costs.mean() * squares * (n_classes - 1) / n_classes**2, n_classes)
    solve = lambda flat, wanted: _newton(rows, flat.reshape(n_classes, -1), wanted, bend, penalty, squares)
    return minimise(evaluate, np.zeros((1, len(scale))), scale, solve=solve).reshape(n_classes, -1)


def linear_model(spark: SparkSession, weights: np.ndarray, two_classes: bool = False) -> LogisticRegressionModel:
    """A saveable stage with the given weights: a row for each class, the intercept last.

    Its raw scores are the margins ``weights . features``.  With ``two_classes``
    the only row is that of class 1, and class 0 has the opposite margin.
    """
    if not two_classes:
        # Such a model has at least two rows of weights.
        weights = np.vstack((weights, np.zeros((max(2 - len(weights), 0), weights.shape[1]))))
    matrix = DenseMatrix(len(weights), weights.shape[1] - 1, weights[:, :-1].ravel(order="F").tolist(), isTransposed=two_classes)
    uid = f"linear_{uuid.uuid4().hex[:12]}"
    model = LogisticRegressionModel(LogisticRegressionModel._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel", uid, _py2java(spark.sparkContext, matrix),
        _py2java(spark.sparkContext, Vectors.dense(weights[:, -1].tolist())), max(len(weights), 2), not two_classes))
    model._resetUid(uid)
    return model.setFeaturesCol("features")

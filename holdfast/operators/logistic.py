"""Ridge logistic regression for several populations at once.

Newton's method needs only a few passes over the data, and each pass covers all populations: tasks
compute partial sums of the loss, gradient and Hessian for their partition, and Spark aggregates
them. MLlib's optimizer would take dozens of passes for each population in turn.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.reshape import melt
from holdfast.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_ITERATIONS = 100
STEP_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LogisticModel:
    """Weights for standardized features (intercept first) and the population size."""

    features: tuple[str, ...]
    n: int
    means: np.ndarray
    inverse_scales: np.ndarray
    weights: np.ndarray

    def coefficients(self) -> dict[str, float]:
        """Return the weights keyed by term name."""
        return dict(zip(("intercept", *self.features), self.weights.tolist()))

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the model's feature columns."""
        slopes = self.weights[1:] * self.inverse_scales
        logit = F.lit(float(self.weights[0] - slopes @ self.means))
        for name, slope in zip(self.features, slopes.tolist()):
            logit += F.col(name) * slope
        return 1 / (1 + F.exp(-logit))

    def sums(self, feature_values: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the log loss, gradient and Hessian summed over a batch, as one flat array."""
        standardized = (feature_values - self.means) * self.inverse_scales
        design_matrix = np.column_stack([np.ones(len(labels)), standardized])
        logits = design_matrix @ self.weights
        softplus = np.logaddexp(0, logits)
        probabilities = np.exp(logits - softplus)
        gradient = design_matrix.T @ (probabilities - labels)
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix
        return np.concatenate(
            [[np.sum(softplus - labels * logits)], gradient, hessian.ravel()]
        )


def signed_log(value: Column) -> Column:
    """Apply a sign-preserving log1p transform to a heavy-tailed value; null becomes zero."""
    return F.coalesce(F.signum(value) * F.log1p(F.abs(value)), F.lit(0.0))


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: Column,
    population: Column,
    penalty: float,
) -> dict[int, LogisticModel]:
    """Minimize mean log loss plus ``penalty`` times the sum of the squared feature weights.

    Args:
        df: A materialized table, since every iteration scans it. Features must not be null.
        features: Numeric columns; each is standardized within its population.
        label: A boolean expression.
        population: A low-cardinality integer expression, such as a month number.
        penalty: L2 regularization strength. The intercept is not penalized.

    Returns:
        A model for each population in which both labels occur.
    """
    training_data = df.select(
        population.cast("bigint").alias("_population"),
        label.cast("double").alias("_label"),
        *[F.col(name).cast("double") for name in features],
    )
    ridge = np.array([0.0] + [2 * penalty] * len(features))
    n_terms = len(ridge)
    pending = _initialize_models(training_data, features)
    best = {}
    fitted = {}
    for _ in range(MAX_ITERATIONS):
        if not pending:
            return fitted
        for key, sums in _sum_over_rows(training_data, features, pending).items():
            model = pending.pop(key)
            weights = model.weights
            mean_stats = sums / model.n
            loss = mean_stats[0] + ridge @ weights**2 / 2
            best_loss, best_weights = best.get(key, (np.inf, weights))
            if loss > best_loss:
                # The last step increased the loss, so backtrack by halving it.
                pending[key] = replace(model, weights=(weights + best_weights) / 2)
                continue
            best[key] = loss, weights
            hessian = mean_stats[1 + n_terms :].reshape(n_terms, n_terms) + np.diag(
                ridge
            )
            step = np.linalg.solve(
                hessian, mean_stats[1 : 1 + n_terms] + ridge * weights
            )
            converged = np.abs(step).max() < STEP_TOLERANCE
            (fitted if converged else pending)[key] = replace(
                model, weights=weights - step
            )
    raise ArithmeticError(
        f"The logistic fit did not converge in {MAX_ITERATIONS} passes"
    )


def _initialize_models(
    training_data: DataFrame, features: Sequence[str]
) -> dict[int, LogisticModel]:
    """Build an intercept-only base rate model for each population that has both labels."""
    melted = melt(
        training_data,
        ["_population"],
        {name: F.col(name) for name in ["_label", *features]},
    )
    moments = melted.groupBy("_population", "feature").agg(
        F.expr("count(*) AS n"),
        F.expr("avg(value) AS mean"),
        F.expr(
            "IF(max(value) > min(value), 1 / stddev_pop(value), 0) AS inverse_scale"
        ),
    )
    stats_by_population = defaultdict(dict)
    for row in moments.collect():
        stats_by_population[row["_population"]][row.feature] = row
    return {
        key: LogisticModel(
            tuple(features),
            label_stats.n,
            np.array([column_stats[name].mean for name in features]),
            np.array([column_stats[name].inverse_scale for name in features]),
            np.array(
                [np.log(label_stats.mean / (1 - label_stats.mean))]
                + [0.0] * len(features)
            ),
        )
        for key, column_stats in stats_by_population.items()
        if (label_stats := column_stats["_label"]).inverse_scale
    }


def _sum_over_rows(
    training_data: DataFrame,
    features: Sequence[str],
    models: Mapping[int, LogisticModel],
) -> dict[int, np.ndarray]:
    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = defaultdict(float)
        for batch in batches:
            for key, group in batch.groupby("_population"):
                feature_values = group[list(features)].to_numpy()
                labels = group["_label"].to_numpy()
                totals[key] += models[key].sums(feature_values, labels)
        for key, sums in totals.items():
            yield pd.DataFrame(
                {"population": key, "slot": np.arange(len(sums)), "part": sums}
            )

    partial_sums = training_data.where(
        F.col("_population").isin(list(models))
    ).mapInPandas(sum_partition, "population bigint, slot bigint, part double")
    sums_by_population = defaultdict(list)
    for key, _, value in sorted(
        partial_sums.groupBy("population", "slot").sum("part").collect()
    ):
        sums_by_population[key].append(value)
    return {key: np.array(values) for key, values in sums_by_population.items()}

"""Linear models fitted with MLlib, stored as tables and scored with column expressions.

A model is defined by its terms, which are named numeric feature expressions. Storing coefficients
in a table makes the model easy to inspect and lets it be replaced atomically like any other table.
Rows are scored during the scan without building a feature vector for each.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, map_from_arrays

from spokehouse.sources.scratch import materialize

INTERCEPT = "intercept"

# Train/test split: earlier dates are used for training; this date and later are held out.
HOLDOUT_START = date(2021, 3, 1)


def _to_numeric(term: Column) -> Column:
    """Cast a term to double, mapping true to 1 and false or null to 0."""
    return coalesce(term.cast("double"), lit(0.0))


def fit(
    estimator: Estimator, examples: DataFrame, terms: Sequence[str], prior: float = 0.0
) -> DataFrame:
    """Fit a ``coefficient`` per ``term``, falling back to the constant ``prior`` on empty input.

    ``examples`` must have ``label`` and ``weight`` columns, plus one column per term.
    """
    examples = materialize(examples)
    if examples.isEmpty():
        coefficients = [prior] + [0.0] * len(terms)
    else:
        features = array_to_vector(array(*(_to_numeric(col(name)) for name in terms)))
        param_map = {estimator.getParam("weightCol"): "weight"}
        model = estimator.fit(examples.withColumn("features", features), param_map)
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
    coefficient_map = map_from_arrays(lit([INTERCEPT, *terms]), lit(coefficients))
    one_row = examples.sparkSession.range(1, numPartitions=1)
    return one_row.select(explode(coefficient_map).alias("term", "coefficient"))


def linear_predictor(coefficients: DataFrame, terms: Mapping[str, Column]) -> Column:
    """Return the intercept plus the weighted sum of terms, given one coefficient row per term."""
    coefficient_map = dict(coefficients.select("term", "coefficient").collect())
    if coefficient_map.keys() != {INTERCEPT, *terms}:
        raise ValueError(
            "the stored model has other terms than this one; train it again"
        )
    products = (
        _to_numeric(term) * coefficient_map[name] for name, term in terms.items()
    )
    return sum(products, lit(coefficient_map[INTERCEPT]))

"""Tree ensembles that MLlib fits and that then score rows as a plain SQL expression."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, count, count_if, expr

from forecourt.llm.frames import stored
from forecourt.session import scratch_path


@dataclass(frozen=True)
class Ensemble:
    """A `formula` in SQL for the probability of label 1, given the `features` as an array `x`."""

    features: tuple[str, ...]
    formula: str

    def probability(self) -> Column:
        """The score of a row that has the features as columns."""
        # In a lambda, each feature is computed once, and no oversized Java method is generated.
        values = ", ".join(f"double({name})" for name in self.features)
        return expr(f"transform(array(array({values})), x -> {self.formula})[0]")


def fit_boosted_trees(
    examples: DataFrame, features: Sequence[str], n_trees: int, depth: int
) -> Ensemble:
    """Gradient-boosted trees with logistic loss for a bounded table of `features` and `label`."""
    learner = GBTClassifier(maxIter=n_trees, maxDepth=depth, stepSize=0.3, seed=0)

    def formula(model: Model, trees: list[dict[int, Row]]) -> str:
        margin = _balanced_sum_sql(
            [
                f"{weight!r}D * {_tree_to_sql(tree, lambda leaf: leaf.prediction)}"
                for weight, tree in zip(model.treeWeights, trees)
            ]
        )
        return f"1 / (1 + exp(-2 * {margin}))"

    return _fit_ensemble(learner, examples, features, formula)


def fit_random_forest(
    examples: DataFrame, features: Sequence[str], n_trees: int, depth: int
) -> Ensemble:
    """A random forest for a bounded table of `features` and `label`."""
    learner = RandomForestClassifier(numTrees=n_trees, maxDepth=depth, seed=0)

    def positive_share(leaf: Row) -> float:
        return leaf.impurityStats[1] / (sum(leaf.impurityStats) or 1)

    def formula(_: Model, trees: list[dict[int, Row]]) -> str:
        return f"{_balanced_sum_sql([_tree_to_sql(tree, positive_share) for tree in trees])} / {len(trees)}"

    return _fit_ensemble(learner, examples, features, formula)


def _fit_ensemble(
    learner: Estimator,
    examples: DataFrame,
    features: Sequence[str],
    formula: Callable[[Model, list[dict[int, Row]]], str],
) -> Ensemble:
    """Without examples of both labels, every row scores the smoothed share of label 1."""
    values = array(*(col(name).cast("double") for name in features))
    table = stored(examples.select(values.alias("x"), col("label").cast("double")))
    n_examples, n_positive = table.agg(count("*"), count_if(col("label") == 1)).first()
    if n_positive in (0, n_examples):
        return Ensemble(tuple(features), f"{(n_positive + 1) / (n_examples + 2)!r}D")
    # The learners draw random numbers per partition, so a fixed layout makes reruns agree.
    ordered = table.coalesce(1).sortWithinPartitions("x", "label")
    model = learner.fit(ordered.select(array_to_vector("x").alias("features"), "label"))
    path = scratch_path(examples.sparkSession)
    model.save(path)
    trees = [{} for _ in model.treeWeights]
    for number, node in examples.sparkSession.read.parquet(f"{path}/data").collect():
        trees[number][node.id] = node
    return Ensemble(tuple(features), formula(model, trees))


def _tree_to_sql(
    tree: dict[int, Row], value: Callable[[Row], float], node_id: int = 0
) -> str:
    node = tree[node_id]
    if node.leftChild < 0:
        return f"{value(node)!r}D"
    left, right = (
        _tree_to_sql(tree, value, child) for child in (node.leftChild, node.rightChild)
    )
    (threshold,) = node.split.leftCategoriesOrThreshold
    return f"if(x[{node.split.featureIndex}] <= {threshold!r}D, {left}, {right})"


def _balanced_sum_sql(terms: list[str]) -> str:
    """A balanced sum, since the analyzer recurses as deep as an expression is nested."""
    half = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:half])} + {_balanced_sum_sql(terms[half:])})"
        if half
        else terms[0]
    )

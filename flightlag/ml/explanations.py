"""Per-feature contributions to the tree's predicted probability of a long delay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlag.ml.features import FEATURE_SOURCES
from flightlag.ml.tree import DelayTree
from flightlag.operators.copies import deduplicate_by_key
from flightlag.session import create_small_dataframe

_COLUMNS = (
    "base_rate",
    "probability",
    *(f"{source}_effect" for source in FEATURE_SOURCES),
)


def explain_schedule(schedule: DataFrame, tree: DelayTree) -> DataFrame:
    """Decompose each scorable scheduled flight's ``probability`` into ``base_rate`` plus per-feature contributions.

    The change in delay rate at each split on the decision path is attributed to the split feature.
    All flights in a leaf share the same path, so contributions are computed once per leaf.
    """
    nodes = {node.node_id: node for node in tree.nodes()}
    delay_rates = {
        node_id: node.delayed_examples / max(node.examples, 1)
        for node_id, node in nodes.items()
    }

    def explain_leaf(node_id: int) -> list[float]:
        probability = delay_rates[node_id]
        contributions = dict.fromkeys(FEATURE_SOURCES, 0.0)
        while node_id > 1:
            contributions[nodes[node_id // 2].feature] += (
                delay_rates[node_id] - delay_rates[node_id // 2]
            )
            node_id //= 2
        return [delay_rates[1], probability, *contributions.values()]

    leaf_ids = [node_id for node_id, node in nodes.items() if node.feature is None]
    schema = ", ".join(["leaf int", *(f"{name} double" for name in _COLUMNS)])
    explanations = create_small_dataframe(
        schedule.sparkSession,
        [(leaf, *explain_leaf(n)) for leaf, n in enumerate(leaf_ids)],
        schema,
    )
    scheduled = deduplicate_by_key(
        schedule.select("schedule_id", *FEATURE_SOURCES), "schedule_id"
    )
    return (
        tree.score(scheduled)
        .select("schedule_id", "leaf")
        .join(F.broadcast(explanations), "leaf")
        .drop("leaf")
    )

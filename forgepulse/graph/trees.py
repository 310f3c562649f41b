"""Find the roots of a forest represented by parent pointers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.plans.lineage import materialize_with_metrics, release

_JUMPS_PER_STEP = 3


def find_roots(parents: DataFrame) -> DataFrame:
    """Add the ``root`` and ``depth`` to each (``node``, ``parent``) row.

    Uses pointer jumping: each jump replaces a node's ancestor with that ancestor's ancestor. Every
    iteration multiplies the jump distance, so the iteration count is logarithmic in the longest
    chain. Each iteration resolves at least one acyclic chain if any remain, so nodes unresolved
    after an iteration without progress must lead into a cycle. They get a null root and depth.
    """
    state, unresolved_count = _materialize_state(
        parents.selectExpr(
            "node", "parent", "parent AS ancestor", "1L AS depth", "false AS done"
        )
    )
    previous_count = None
    while unresolved_count not in (0, previous_count):
        ancestors = state.selectExpr(
            "node AS ancestor", "struct(ancestor, depth, done) AS above"
        )
        unresolved = state.filter("NOT done")
        for _ in range(_JUMPS_PER_STEP):
            unresolved = unresolved.join(ancestors, "ancestor", "left").selectExpr(
                "node",
                "parent",
                "coalesce(above.ancestor, ancestor) AS ancestor",
                "depth + coalesce(above.depth, 0) AS depth",
                "coalesce(above.done, true) AS done",
            )
        previous_state = state
        previous_count = unresolved_count
        state, unresolved_count = _materialize_state(
            unresolved.unionByName(state.filter("done"))
        )
        release(previous_state)
    return state.selectExpr(
        "node",
        "parent",
        "if(done, ancestor, NULL) AS root",
        "if(done, depth, NULL) AS depth",
    )


def _materialize_state(state: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(
        state, unfinished=F.count_if(~F.col("done"))
    )
    return materialized, metrics["unfinished"]

"""Graph algorithms over people and repositories, implemented as iterative joins.

Every iteration writes its state to the shared checkpoint directory. This truncates the lineage and
limits recomputation after an executor loss to at most one iteration.
"""

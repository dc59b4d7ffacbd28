"""Iterative transformations with periodic checkpoints to truncate lineage."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from trailmill.plans.workspace import checkpoint

# Steps within one plan reuse the shuffle of their static input, but planning slows as the plan grows.
STEPS_PER_CHECKPOINT = 4


def repeat(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, n_iterations: int
) -> DataFrame:
    """Apply `step` to `state` `n_iterations` times. `step` must read its input only once."""
    for iteration in range(n_iterations):
        if iteration and iteration % STEPS_PER_CHECKPOINT == 0:
            state = checkpoint(state)
        state = step(state)
    return state

"""What the operators that use only built-in functions must not have in their plans."""

import re

from pyspark.sql import DataFrame

from tests.compare import physical_plan


def assert_native_plan(result: DataFrame, stored_steps: list[DataFrame]) -> None:
    """Neither the result nor any step stored on the way runs Python, or joins without a key."""
    assert stored_steps
    for plan in map(physical_plan, [*stored_steps, result]):
        assert not re.search(
            "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan
        ), plan

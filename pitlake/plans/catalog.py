"""Registry of the query entry points of all domains, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pitlake.plans.customers import queries as customers
from pitlake.plans.knowledge import queries as knowledge
from pitlake.plans.maintenance import queries as maintenance
from pitlake.plans.racing import queries as racing

type Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function of the ``queries`` modules. Each takes a SparkSession and a data directory."""
    return {
        name: member
        for module in (racing, customers, maintenance, knowledge)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

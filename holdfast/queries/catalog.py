"""Registry of query functions by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from holdfast.queries import (
    balance,
    campaigns,
    design,
    extracts,
    ledger,
    population,
    profiling,
    runs,
    splits,
    streams,
)

QUERY_MODULES = (
    runs,
    population,
    splits,
    ledger,
    balance,
    extracts,
    profiling,
    design,
    campaigns,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}

"""Build, maintain and monitor a permanent marketing holdout on Apache Spark."""

from holdfast.config import HoldoutConfig
from holdfast.sources.ledger import Ledger
from holdfast.sources.warehouse import (
    CatalogWarehouse,
    FolderWarehouse,
    JdbcWarehouse,
    Warehouse,
)

__all__ = [
    "CatalogWarehouse",
    "FolderWarehouse",
    "HoldoutConfig",
    "JdbcWarehouse",
    "Ledger",
    "Warehouse",
]

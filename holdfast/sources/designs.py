"""Registry, stored with a ledger, of the salt and strata required for each month."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import SparkSession

from holdfast.config import DEFAULT_CONFIG, HoldoutConfig
from holdfast.sources import files


class DesignError(ValueError):
    """Raised when a run or a new design conflicts with the ledger's design registry."""


@dataclass(frozen=True)
class DeclaredDesign:
    """One version of the split design, effective from ``start`` until the next version starts."""

    version: int
    salt: str
    hash_algorithm: str
    strata: tuple[str, ...]
    start: date

    @classmethod
    def of(cls, config: HoldoutConfig, start: date = date.min) -> DeclaredDesign:
        """Build a design from the config fields that determine holdout assignment."""
        return cls(
            config.version,
            config.salt,
            config.hash_algorithm,
            tuple(config.strata),
            start,
        )


class DesignRegistry:
    """A directory with one JSON file per version. Historical ledger rows are never consulted."""

    def __init__(self, spark: SparkSession, registry_dir: str) -> None:
        self._spark = spark
        self._folder = registry_dir

    def all(self) -> list[DeclaredDesign]:
        """Return all declared designs in ascending version order."""
        designs = []
        for filename in files.entries(self._spark, self._folder):
            if filename.endswith(".json"):
                fields = json.loads(
                    files.read_text(self._spark, f"{self._folder}/{filename}")
                )
                fields["strata"] = tuple(fields["strata"])
                fields["start"] = date.fromisoformat(fields["start"])
                designs.append(DeclaredDesign(**fields))
        return sorted(designs, key=lambda design: design.version)

    def in_force(self, month: date) -> DeclaredDesign:
        """Return the design in effect for a month's batch."""
        candidates = [design for design in self.all() if design.start <= month]
        if not candidates:
            raise DesignError(
                f"No salt and version are declared for {month}; declare them first"
            )
        return candidates[-1]

    def declare(self, design: DeclaredDesign) -> bool:
        """Register a design version and return whether it was new.

        A later version may change the strata for new subscribers, but changing the salt or hash
        algorithm requires a new ledger. Declared versions are immutable.
        """
        existing_designs = self.all()
        if design in existing_designs:
            return False
        for existing in existing_designs:
            if (design.salt, design.hash_algorithm) != (
                existing.salt,
                existing.hash_algorithm,
            ):
                raise DesignError(
                    "A revision must keep the salt and hash; start a new ledger"
                )
            if design.version <= existing.version:
                raise DesignError(f"Version {existing.version} is already declared")
            if design.start < existing.start:
                raise DesignError(f"A revision cannot start before {existing.start}")
        content = json.dumps(asdict(design), default=str)
        files.write_text(
            self._spark, content, self._folder, f"version-{design.version}.json"
        )
        return True

    def settings_for(self, month: date, config: HoldoutConfig) -> HoldoutConfig:
        """Validate a run's config against the month's design and apply the declared strata."""
        design = self.in_force(month)
        if config.strata == DEFAULT_CONFIG.strata:
            config = replace(config, strata=design.strata)
        expected = asdict(design)
        mismatches = [
            f"{name} is {value!r} instead of {expected[name]!r}"
            for name, value in asdict(DeclaredDesign.of(config, design.start)).items()
            if value != expected[name]
        ]
        if mismatches:
            raise DesignError(
                f"Not the design declared for {month}: {'; '.join(mismatches)}"
            )
        return config

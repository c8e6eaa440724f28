"""Catalog metadata for tables."""

from collections.abc import Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ForeignKey:
    column: str
    target_table: str
    target_column: str


@dataclass(frozen=True)
class Relation:
    """A catalog entry. Its key constraints are declared only, so the data may violate them."""

    name: str
    primary_key: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()
    is_view: bool = False

    def renamed(self, names: Mapping[str, str]) -> "Relation":
        """Return a copy with the table and its foreign key targets renamed if listed in ``names``."""
        foreign_keys = tuple(
            replace(fk, target_table=names.get(fk.target_table, fk.target_table))
            for fk in self.foreign_keys
        )
        return replace(
            self, name=names.get(self.name, self.name), foreign_keys=foreign_keys
        )

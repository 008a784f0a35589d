"""Configuration for the nightly pipeline."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from pathlib import Path
from typing import Any

from pyspark.sql.types import StructType

from tillhouse.bronze.ingest import NIGHTLY_SOURCES
from tillhouse.entities import ENTITIES, STAR_ENTITIES, Entity
from tillhouse.gold.dimensions import DEFAULT_CALENDAR, Calendar
from tillhouse.sources.catalog import CatalogNames
from tillhouse.sources.landing import JSON_FORMATS, LandingSource


@dataclass(frozen=True)
class RunConfig:
    """Sources, merge targets and output locations for a pipeline run.

    Attributes:
        landing_dir: a directory with one subdirectory per source. If unset, runs start from bronze.
        only_new_files: load each file only once. If false, every run loads all available files.
        merged: the entities whose bronze rows are merged into silver.
        catalog_schema: an existing Spark catalog schema in which the gold tables are exposed as
            views once all quality gates have passed.
        catalog: Spark catalog names for the bronze, silver and gold tables. If set, the run starts
            from bronze and writes its data files to `warehouse_dir`.
    """

    warehouse_dir: str
    landing_dir: str | None = None
    sources: tuple[LandingSource, ...] = NIGHTLY_SOURCES
    only_new_files: bool = True
    merged: tuple[Entity, ...] = STAR_ENTITIES
    calendar: Calendar = DEFAULT_CALENDAR
    catalog_schema: str | None = None
    catalog: CatalogNames | None = None

    def __post_init__(self) -> None:
        entity_names = {source.entity.name for source in self.sources}
        table_names = {source.table for source in self.sources}
        if min(len(entity_names), len(table_names)) < len(self.sources):
            raise ValueError(
                "each source needs an entity and a bronze table of its own"
            )
        if entities_without_keys := [
            entity.name for entity in self.merged if not entity.keys
        ]:
            raise ValueError(f"{entities_without_keys} cannot be merged without keys")
        if self.catalog and (self.landing_dir or self.catalog_schema):
            raise ValueError(
                "a run on catalog tables takes no landing_dir and no catalog_schema"
            )

    def bronze_table(self, entity: Entity) -> str:
        """Return the name of the entity's bronze table."""
        configured_tables = (
            source.table for source in self.sources if source.entity == entity
        )
        return next(configured_tables, entity.bronze_table)

    @classmethod
    def from_toml(cls, path: str | Path) -> RunConfig:
        """Read a file such as conf/nightly.toml. An unknown setting is an error.

        Declared fields are parsed by Spark, so a session has to be running.
        """
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        entity_configs = settings.pop("entities", {})
        entities = ENTITIES | {
            name: _build_entity(name, **entry) for name, entry in entity_configs.items()
        }
        if "sources" in settings:
            settings["sources"] = tuple(
                _source(entities, **entry) for entry in settings["sources"]
            )
        if "merged" in settings:
            settings["merged"] = tuple(
                _get_entity(entities, name) for name in settings["merged"]
            )
        if "calendar" in settings:
            settings["calendar"] = Calendar(**settings["calendar"])
        if "catalog" in settings:
            settings["catalog"] = CatalogNames(**settings["catalog"])
        return cls(**settings)


def _build_entity(
    name: str, fields: str = "", keys: Sequence[str] = (), required: Sequence[str] = ()
) -> Entity:
    schema = StructType.fromDDL(fields) if fields else StructType()
    return Entity(name, schema, keys=tuple(keys), required=(*keys, *required))


def _get_entity(entities: Mapping[str, Entity], name: str) -> Entity:
    if name not in entities:
        raise ValueError(
            f"no entity is named {name}; the entities are {list(entities)}"
        )
    return entities[name]


def _source(
    entities: Mapping[str, Entity],
    entity: str,
    formats: Sequence[str] = JSON_FORMATS,
    **overrides: Any,
) -> LandingSource:
    return replace(
        LandingSource.of(_get_entity(entities, entity), tuple(formats)), **overrides
    )

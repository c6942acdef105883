"""TOML source configuration, with one section each for ``users``, ``plans`` and ``transactions``::

    [plans]
    kind = "jdbc"
    url = "jdbc:postgresql://${DB_HOST}/savings"
    table = "public.savings_plan"
    properties = { user = "${DB_USER}", password = "${DB_PASSWORD}" }

``kind`` is jdbc, document_store, json_lines or parquet, and the other keys are that source's fields.
``${NAME}`` expands to an environment variable, which keeps secrets out of the file; ``$$`` escapes a dollar sign.
"""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from functools import partial
from string import Template

from nestegg.sources import SavingsSources, Source
from nestegg.sources.databases import DocumentStoreSource, JdbcSource
from nestegg.sources.files import JsonLinesSource, ParquetSource
from nestegg.tables import SOURCE_PLANS, SOURCE_TRANSACTIONS, USER_DOCUMENTS, Table

_SECTIONS = {
    "users": USER_DOCUMENTS,
    "plans": SOURCE_PLANS,
    "transactions": SOURCE_TRANSACTIONS,
}


def parse_sources_toml(
    text: str, variables: Mapping[str, str] = os.environ
) -> SavingsSources:
    sections = _substitute_variables(tomllib.loads(text), variables)
    if set(sections) != set(_SECTIONS):
        raise ValueError(
            f"expected the sections {list(_SECTIONS)}, found {list(sections)}"
        )
    return SavingsSources(
        **{
            name: _create_source(table, **sections[name])
            for name, table in _SECTIONS.items()
        }
    )


def _create_source(declared: Table, kind: str, **options) -> Source:
    factories = {
        "jdbc": partial(JdbcSource, key=declared.key[0]),
        "document_store": DocumentStoreSource,
        "json_lines": JsonLinesSource,
        "parquet": partial(ParquetSource, table=declared),
    }
    if kind not in factories:
        raise ValueError(
            f"unknown kind of source {kind!r}; expected one of {list(factories)}"
        )
    return factories[kind](**options)


def _substitute_variables(value, variables: Mapping[str, str]):
    if isinstance(value, dict):
        return {
            name: _substitute_variables(item, variables) for name, item in value.items()
        }
    return Template(value).substitute(variables) if isinstance(value, str) else value

"""Batch loads that build a subset of the warehouse.

These loads regenerate surrogate keys. Tables from an earlier load that are not rebuilt are unpublished, since the
fact's foreign keys would otherwise reference the wrong dimension members.
"""

from collections.abc import Sequence

from starloom.plans import model
from starloom.plans.inputs import DEFAULT_LOAD_OPTIONS, Inputs, LoadOptions
from starloom.plans.star import (
    Dimension,
    audit_constraints,
    write_dimensions,
    write_star,
)
from starloom.sources.store import TableStore


def load_sources(
    store: TableStore, inputs: Inputs, options: LoadOptions = DEFAULT_LOAD_OPTIONS
) -> None:
    """Publish the cleaned incidents, the daily weather or both."""
    with store.edit() as draft:
        inputs.write_sources(draft, options)


def load_staging(
    store: TableStore, inputs: Inputs, options: LoadOptions = DEFAULT_LOAD_OPTIONS
) -> None:
    """Publish both source tables and the staging table, which joins each cleaned incident to its daily weather."""
    with store.edit() as draft:
        inputs.write_sources(draft, options)
        draft.replace(model.STAGING, model.read_staged_incidents(draft))


def load_keyed_staging(
    store: TableStore, inputs: Inputs, options: LoadOptions = DEFAULT_LOAD_OPTIONS
) -> None:
    """Publish the sources, the date and event tables, and a staging table with both surrogate keys."""
    dimensions = [model.DATE, model.EVENT]
    with store.edit() as draft:
        inputs.write_sources(draft, options)
        write_dimensions(draft, draft.read(model.INCIDENTS), dimensions)
        keyed_df = model.read_staged_incidents(draft, keyed_by=dimensions)
        trailing_cols = [
            *(dimension.surrogate_key for dimension in dimensions),
            "line_no",
        ]
        draft.replace(
            model.STAGING,
            keyed_df.select(*keyed_df.drop(*trailing_cols).columns, *trailing_cols),
        )
        constraints = [
            constraint
            for dimension in dimensions
            for constraint in (
                *dimension.constraints,
                dimension.foreign_key_from(model.STAGING),
            )
        ]
        audit_constraints(draft, constraints, strict=options.strict)


def load_dimensions(
    store: TableStore,
    inputs: Inputs,
    dimensions: Sequence[Dimension],
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> None:
    """Publish the given dimensions and their sources. Only the climate dimension requires weather readings."""
    with store.edit() as draft:
        inputs.write_sources(draft, options)
        write_dimensions(draft, model.read_staged_incidents(draft), dimensions)
        audit_constraints(
            draft,
            [
                constraint
                for dimension in dimensions
                for constraint in dimension.constraints
            ],
            strict=options.strict,
        )


def load_fact(
    store: TableStore, inputs: Inputs, options: LoadOptions = DEFAULT_LOAD_OPTIONS
) -> None:
    """Publish the sources, the four lookups and the fact table, without the descriptive dimension tables."""
    with store.edit() as draft:
        inputs.write_sources(draft, options)
        write_star(draft, model.read_staged_incidents(draft), model.FACT_AND_LOOKUPS)
        audit_constraints(
            draft, model.FACT_AND_LOOKUPS.constraints, strict=options.strict
        )

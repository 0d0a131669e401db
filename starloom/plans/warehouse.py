"""End-to-end load that builds and validates the thirteen warehouse tables from raw incidents and readings."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from starloom.errors import StarloomError
from starloom.operators.frames import table_shapes
from starloom.plans import model
from starloom.plans.incidents import flag_duplicate_ids
from starloom.plans.inputs import DEFAULT_LOAD_OPTIONS, Inputs, LoadOptions
from starloom.plans.star import (
    CONSTRAINT_REPORT,
    audit_constraints,
    build_fact_rows,
    fail_on_violations,
    write_dimensions,
    write_star,
)
from starloom.runtime.concurrency import run_concurrently
from starloom.sources.store import Draft, Snapshot, TableStore


@dataclass(frozen=True)
class Stage:
    """A load stage and the warehouse tables it writes. A load can resume after any completed stage."""

    tables: list[str]
    write: Callable[[Draft, Inputs, LoadOptions], None]


def _write_sources(draft: Draft, inputs: Inputs, options: LoadOptions) -> None:
    inputs.write_sources(draft, options)


def _write_date_and_event(draft: Draft, *_) -> None:
    write_dimensions(draft, draft.read(model.INCIDENTS), [model.EVENT, model.DATE])


def _write_climate_and_neighbourhood(draft: Draft, *_) -> None:
    write_dimensions(
        draft, model.read_staged_incidents(draft), [model.CLIMATE, model.NEIGHBOURHOOD]
    )


def _write_fact(draft: Draft, _: Inputs, options: LoadOptions) -> None:
    star = model.WAREHOUSE
    draft.replace(
        model.FACT,
        build_fact_rows(model.read_staged_incidents(draft), draft, star),
        star.fact_order,
    )
    audit_constraints(draft, star.constraints, strict=options.strict)


STAGES = {
    "sources": Stage([model.INCIDENTS, model.WEATHER], _write_sources),
    "date_and_event": Stage(
        model.DATE.tables + model.EVENT.tables, _write_date_and_event
    ),
    "climate_and_neighbourhood": Stage(
        model.CLIMATE.tables + model.NEIGHBOURHOOD.tables,
        _write_climate_and_neighbourhood,
    ),
    "fact": Stage([model.FACT], _write_fact),
}


def build_warehouse(
    store: TableStore, inputs: Inputs, options: LoadOptions = DEFAULT_LOAD_OPTIONS
) -> None:
    """Build the warehouse, check its key constraints and atomically replace any previously published version."""
    source_stage, *dimension_stages, fact_stage = STAGES.values()
    with store.edit() as draft:
        draft.notes.pop("load", None)
        source_stage.write(draft, inputs, options)
        run_concurrently(
            store.spark,
            [
                partial(stage.write, draft, inputs, options)
                for stage in dimension_stages
            ],
        )
        fact_stage.write(draft, inputs, options)


def build_resumably(
    store: TableStore,
    inputs: Inputs,
    load_id: str,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    stop_after: str | None = None,
) -> list[str]:
    """Like ``build_warehouse``, but checkpoint each completed stage under ``load_id``, which identifies the inputs.

    Rerunning with the same id after a failure or ``stop_after`` skips completed stages. Nothing is visible
    to readers until the fact table is written and validated. Returns the names of the tables reused from
    a previous attempt.
    """
    if stop_after and stop_after not in STAGES:
        raise ValueError(f"stop_after must be one of {list(STAGES)}")
    reused_tables = []
    for name, stage in STAGES.items():
        with store.edit(job=load_id, publish=model.FACT in stage.tables) as draft:
            completed_stages = _get_completed_stages(draft, load_id, options)
            if name in completed_stages:
                reused_tables += stage.tables
            else:
                stage.write(draft, inputs, options)
                completed_stages.append(name)
        if name == stop_after:
            break
    return reused_tables


def _get_completed_stages(
    draft: Draft, load_id: str, options: LoadOptions
) -> list[str]:
    """Return this load's completed stages. Appending to the returned list updates the draft's metadata."""
    if draft.notes.get("load", {}).get("id") != load_id:
        draft.notes["load"] = {"id": load_id, "options": repr(options), "stages": []}
    progress = draft.notes["load"]
    if progress["options"] != repr(options):
        raise StarloomError(
            f"load {load_id} was started with {progress['options']}; other options need a new id"
        )
    return progress["stages"]


def build_valid_warehouse(
    store: TableStore, inputs: Inputs, options: LoadOptions = DEFAULT_LOAD_OPTIONS
) -> None:
    """Publish a warehouse that satisfies every key constraint, regardless of input quality.

    Incidents that duplicate an earlier id or fall on a day without temperatures are quarantined. A date
    or neighbourhood with conflicting attributes takes the values from its first incident.
    """
    star = model.WAREHOUSE.with_dimensions(model.settled)
    reason = when(col("repeated"), "repeated_event_id").when(
        col("temperature_mean").isNull(), "no_temperature"
    )
    with store.edit() as draft:
        inputs.write_sources(draft, options)
        columns = draft.schema(model.INCIDENTS).names
        flagged = flag_duplicate_ids(model.read_staged_incidents(draft)).select(
            *columns, reason.alias("reason")
        )
        draft.replace(
            model.HELD_BACK_INCIDENTS,
            draft.replace_unless(model.INCIDENTS, flagged, "reason"),
        )
        write_star(draft, model.read_staged_incidents(draft), star)
        audit_constraints(draft, star.constraints, strict=True)


def validate_warehouse(store: TableStore, *, strict: bool = False) -> DataFrame:
    """Validate the nine primary and eight foreign keys of the published tables; write and return the report.

    If ``strict``, any violation raises an error after the report is written.
    """
    with store.edit() as draft:
        audit_constraints(draft, model.WAREHOUSE.constraints)
    report = store.read(CONSTRAINT_REPORT)
    if strict:
        fail_on_violations(report)
    return report


def count_table_rows(snapshot: Snapshot) -> DataFrame:
    """Read each of the thirteen warehouse tables and return its ``row_count``."""
    return table_shapes(
        {name: snapshot.read(name) for name in model.WAREHOUSE_TABLES}
    ).drop("column_count")

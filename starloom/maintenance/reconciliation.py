"""Reconcile the fact table with source incidents to find missing, extra and mislinked rows that key checks miss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from starloom.operators.frames import stack
from starloom.operators.joins import join_lookup
from starloom.plans import model
from starloom.runtime.scratch import materialize
from starloom.sources.store import TableStore

FACT_FINDINGS = "fact_findings"


def reconcile_fact(store: TableStore, incidents: DataFrame) -> DataFrame:
    """Write row count mismatches per event, day and neighbourhood to ``fact_findings`` and return them.

    ``finding`` is 'missing' if the event is absent from the fact table, 'unknown' if it is absent from ``incidents``,
    'repeated' if both contain the combination, and 'misplaced' otherwise. Orphaned foreign keys resolve to nulls,
    which compare as equal.
    """
    count_columns = ("fact_rows", "source_rows")
    with store.edit() as draft:
        tables = zip(
            count_columns, (model.read_fact_with_natural_keys(draft), incidents)
        )
        combined = stack(
            df.select(*model.NATURAL_KEYS, lit(1).alias(name)) for name, df in tables
        )
        counts = combined.groupBy(*model.NATURAL_KEYS).agg(
            *[count(name).alias(name) for name in count_columns]
        )
        mismatches = materialize(
            counts.filter(col("fact_rows") != col("source_rows"))
        ).select("*", _event_join_key())
        finding = coalesce(
            "lacking",
            when(least(*count_columns) > 0, "repeated").otherwise("misplaced"),
        )
        joined = join_lookup(
            mismatches, _find_unmatched_events(mismatches, incidents), ["event"]
        )
        draft.replace(
            FACT_FINDINGS,
            joined.select(
                *model.NATURAL_KEYS, *count_columns, finding.alias("finding")
            ),
        )
    return store.read(FACT_FINDINGS)


def _event_join_key() -> Column:
    """Wrap the event id in a struct to make a null-safe join key."""
    return struct("event_id").alias("event")


def _find_unmatched_events(mismatches: DataFrame, incidents: DataFrame) -> DataFrame:
    """Materialize and return the events present on only one side, with their finding in ``lacking``.

    If an event has more incidents than its mismatches account for, it also has a combination present on both sides.
    """
    totals = mismatches.groupBy("event").agg(
        F.sum("fact_rows").alias("facts"), F.sum("source_rows").alias("sources")
    )
    candidates = materialize(totals.filter(least("facts", "sources") == 0))
    source_counts = (
        join_lookup(
            incidents.select(_event_join_key()), candidates, ["event"], "left_semi"
        )
        .groupBy("event")
        .count()
    )
    unmatched = candidates.join(source_counts, "event", "left").filter(
        zeroifnull("count") == col("sources")
    )
    finding = when(col("facts") == 0, "missing").otherwise("unknown")
    return materialize(unmatched.select("event", finding.alias("lacking")))

"""An update that affects most dates does not materialize tables that it only reads."""

from starloom.functions.dates import DATE_COLUMNS
from starloom.plans import model
from starloom.plans.star import check_member_constraints
from starloom.runtime.scratch import materialize
from tests.support import rows_of, written_rows


def test_foreign_key_check_on_most_facts_does_not_materialize_event_lookup(
    spark, small_warehouse
):
    foreign_key = model.EVENT.foreign_key_from(model.FACT)
    with small_warehouse.edit() as draft:
        lookup = draft.read(model.EVENT.lookup_table)
        incidents = draft.read(model.INCIDENTS)
        draft.replace(model.EVENT.lookup_table, lookup.filter("event_id != 'go-1'"))
        for df, expected_writes in (
            (incidents.filter("event_id != 'go-5'"), 2),
            (incidents, 1),
        ):
            dates = materialize(df.select(*DATE_COLUMNS).distinct())
            with written_rows() as row_counts:
                report = check_member_constraints(
                    draft, model.WAREHOUSE, dates, [foreign_key]
                )
            assert rows_of(report, "checked_rows", "violations") == [(df.count(), 1)]
            assert len(row_counts) == expected_writes

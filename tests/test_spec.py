import json
from dataclasses import asdict

import pytest

from stowage import Field, Identity, TableSpec
from stowage.model import CUSTOMERS, RUN_LOG
from stowage.spec import INLINE, OFFLOAD_LARGE_ONLY
from tests.support import create_df


def test_fixed_width_customer_columns_total_45_bytes():
    assert CUSTOMERS.fixed_bytes == 45
    assert [field.name for field in CUSTOMERS.variable] == [
        "c_name",
        "c_address",
        "c_comment",
        "c_companylogo",
    ]


def test_placement_policy_determines_movable_columns():
    assert CUSTOMERS.movable == CUSTOMERS.variable
    assert [
        field.name for field in CUSTOMERS.but(placement=OFFLOAD_LARGE_ONLY).movable
    ] == ["c_companylogo"]
    assert CUSTOMERS.but(placement=INLINE).movable == ()
    assert CUSTOMERS["c_name"] not in CUSTOMERS.but(order=("c_name",)).movable


def test_bookkeeping_columns_are_excluded_from_row_width():
    extended_spec = CUSTOMERS.with_fields(Field("origin", "string", bookkeeping=True))
    assert (extended_spec.fixed_bytes, extended_spec.variable) == (
        45,
        CUSTOMERS.variable,
    )


def test_spec_inferred_from_dataframe_can_replace_and_add_fields(spark):
    inferred_spec = TableSpec.like(
        create_df(spark, "Id bigint, note string", []), key=("id",)
    )
    updated_spec = inferred_spec.with_fields(
        Field("NOTE", "VARCHAR(8000)"), Field("logo", "binary")
    )
    assert updated_spec.ddl == "id bigint, note string, logo binary"
    assert updated_spec["note"].max_bytes == 8000 and updated_spec["logo"].large


@pytest.mark.parametrize("spec", [CUSTOMERS, RUN_LOG])
def test_spec_round_trips_through_json(spec):
    assert TableSpec.from_dict(json.loads(json.dumps(asdict(spec)))) == spec


@pytest.mark.parametrize(
    "define",
    [
        lambda: Field("a b", "int"),
        lambda: Field("NULL", "int"),
        lambda: Field("tags", "array<string>"),
        lambda: Identity("id", step=0),
        lambda: TableSpec((Field("a", "int"), Field("A", "int"))),
        lambda: TableSpec((Field("a", "int"),), key=("b",)),
        lambda: CUSTOMERS.select("c_name"),
    ],
)
def test_rejects_invalid_definitions(define):
    with pytest.raises(ValueError):
        define()

"""Table definitions: schemas, keys, defaults and constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from larder.functions.sql import sql_literal_list
from larder.vocabulary import SCHOOL_KINDS_BY_TYPE


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    Attributes:
        name: the table name, also used as its directory name.
        columns: SQL type by column name, in order.
        id_column: the surrogate id, if the table has one.
        key: the business key, which loads use to match existing rows.
        dated_by: the date column in the key, used for clustering and for file skipping in loads.
        clustered_by: an alternative clustering column, for tables that are queried by it.
        additive: columns that are summed across rows that match on all other columns.
        is_stream_state: whether a stream updates the table per micro-batch, and so compacts it.
        defaults: default SQL expression by column, for columns that a writer may omit.
        optional: columns that may be missing from an input; they are read as null.
        checks: check constraint by column, as a SQL predicate that every row should satisfy.
        parents: the tables referenced by foreign keys, each named after the parent's id column.
    """

    name: str
    columns: Mapping[str, str]
    id_column: str | None = None
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    clustered_by: str | None = None
    additive: tuple[str, ...] = ()
    is_stream_state: bool = False
    defaults: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    parents: tuple[Table, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def required(self) -> list[str]:
        """The columns that every input must have."""
        return [name for name in self.columns if name not in self.optional]

    @property
    def identity(self) -> list[str]:
        """The key columns on which a newer version of a row replaces an older one."""
        return [self.id_column] if self.id_column else list(self.key)

    @property
    def text_columns(self) -> list[str]:
        """The columns of type string."""
        return [name for name, sql_type in self.columns.items() if sql_type == "string"]


_CREATED_AT_DEFAULT = {"created_at": "current_timestamp()"}

# Raw inputs

SOURCE_FILES = Table(
    "source_files",
    {"file_id": "bigint", "file_name": "string", "kind": "string", "content": "binary"},
    id_column="file_id",
)

MEAL_FEED = Table(
    "meal_feed",
    {
        "line_no": "bigint",
        "school_name": "string",
        "meal_date": "string",
        "actual_meal_cnt": "string",
        "menu_type": "string",
        "waste_rate": "string",
    },
    id_column="line_no",
    optional=("waste_rate",),
)

CONTRACT_FEED = Table(
    "contract_feed",
    {
        "line_no": "bigint",
        "school_name": "string",
        "supplier_name": "string",
        "contract_date": "string",
        "delivery_start": "string",
        "delivery_end": "string",
        "contract_amount": "string",
        "raw_contract_name": "string",
        "school_region": "string",
        "supplier_region": "string",
    },
    id_column="line_no",
    optional=("raw_contract_name", "school_region", "supplier_region"),
)

# Master tables

SCHOOLS = Table(
    "schools",
    {
        "school_id": "bigint",
        "school_name": "string",
        "region": "string",
        "student_cnt": "int",
        "school_type": "string",
        "created_at": "timestamp",
    },
    id_column="school_id",
    key=("school_name",),
    defaults={"student_cnt": "0", **_CREATED_AT_DEFAULT},
    checks={
        "student_cnt": "student_cnt >= 0",
        "school_type": f"school_type IN ({sql_literal_list(SCHOOL_KINDS_BY_TYPE)})",
    },
)

SUPPLIERS = Table(
    "food_suppliers",
    {
        "supplier_id": "bigint",
        "supplier_name": "string",
        "contact": "string",
        "region": "string",
        "is_active": "tinyint",
        "created_at": "timestamp",
    },
    id_column="supplier_id",
    key=("supplier_name",),
    defaults={
        "contact": "NULL",
        "region": "NULL",
        "is_active": "1",
        **_CREATED_AT_DEFAULT,
    },
    checks={"is_active": "is_active IN (0, 1)"},
)

CATEGORIES = Table(
    "ingredient_categories",
    {
        "category_id": "bigint",
        "category_name": "string",
        "cost_per_person": "decimal(10,2)",
        "created_at": "timestamp",
    },
    id_column="category_id",
    key=("category_name",),
    defaults=_CREATED_AT_DEFAULT,
    checks={"cost_per_person": "cost_per_person > 0"},
)

INGREDIENTS = Table(
    "ingredients",
    {
        "ingredient_id": "bigint",
        "ingredient_name": "string",
        "category": "string",
        "unit": "string",
        "shelf_life": "int",
        "min_stock": "decimal(10,2)",
        "created_at": "timestamp",
    },
    id_column="ingredient_id",
    key=("ingredient_name",),
    defaults={"min_stock": "0", **_CREATED_AT_DEFAULT},
    checks={"shelf_life": "shelf_life > 0", "min_stock": "min_stock >= 0"},
)

RECIPES = Table(
    "menu_recipe",
    {
        "recipe_id": "bigint",
        "menu_type": "string",
        "ingredient_id": "bigint",
        "qty_per_meal": "decimal(8,4)",
        "created_at": "timestamp",
    },
    id_column="recipe_id",
    key=("menu_type", "ingredient_id"),
    defaults=_CREATED_AT_DEFAULT,
    checks={"qty_per_meal": "qty_per_meal > 0"},
    parents=(INGREDIENTS,),
)

# Fact tables

MEAL_RECORDS = Table(
    "meal_records",
    {
        "meal_record_id": "bigint",
        "school_id": "bigint",
        "meal_date": "date",
        "actual_meal_cnt": "int",
        "menu_type": "string",
        "waste_rate": "decimal(5,2)",
        "note": "string",
        "created_at": "timestamp",
    },
    id_column="meal_record_id",
    key=("school_id", "meal_date", "menu_type"),
    dated_by="meal_date",
    defaults={"waste_rate": "NULL", "note": "NULL", **_CREATED_AT_DEFAULT},
    checks={
        "actual_meal_cnt": "actual_meal_cnt >= 0",
        "waste_rate": "waste_rate IS NULL OR waste_rate BETWEEN 0 AND 100",
    },
    parents=(SCHOOLS,),
)

CONTRACTS = Table(
    "supply_contracts",
    {
        "contract_id": "bigint",
        "school_id": "bigint",
        "supplier_id": "bigint",
        "category_id": "bigint",
        "contract_date": "date",
        "delivery_start": "date",
        "delivery_end": "date",
        "contract_amount": "decimal(15,2)",
        "raw_contract_name": "string",
        "created_at": "timestamp",
    },
    id_column="contract_id",
    key=(
        "school_id",
        "supplier_id",
        "category_id",
        "contract_date",
        "delivery_start",
        "delivery_end",
        "contract_amount",
    ),
    dated_by="delivery_start",
    defaults={"raw_contract_name": "NULL", **_CREATED_AT_DEFAULT},
    checks={"contract_amount": "contract_amount > 0"},
    parents=(SCHOOLS, SUPPLIERS, CATEGORIES),
)

# Deliveries are submitted without a total price; it is computed when they are accepted.
DELIVERIES = Table(
    "deliveries",
    {
        "delivery_id": "bigint",
        "school_id": "bigint",
        "ingredient_id": "bigint",
        "supplier_id": "bigint",
        "delivery_date": "date",
        "quantity": "decimal(10,2)",
        "unit_price": "decimal(10,2)",
        "total_price": "decimal(12,2)",
        "created_at": "timestamp",
    },
    id_column="delivery_id",
    defaults=_CREATED_AT_DEFAULT,
    optional=("total_price",),
    checks={"quantity": "quantity > 0", "unit_price": "unit_price > 0"},
    parents=(SCHOOLS, INGREDIENTS, SUPPLIERS),
)

# The log stores running totals, so its amounts need more decimal precision than a single contract.
INVENTORY_LOG = Table(
    "inventory_log",
    {
        "log_id": "bigint",
        "school_id": "bigint",
        "category_id": "bigint",
        "log_date": "date",
        "estimated_stock": "decimal(38,2)",
        "predicted_demand": "decimal(38,2)",
        "stockout_risk_level": "tinyint",
        "note": "string",
        "created_at": "timestamp",
    },
    id_column="log_id",
    key=("school_id", "category_id", "log_date"),
    dated_by="log_date",
    defaults={"stockout_risk_level": "0", "note": "NULL", **_CREATED_AT_DEFAULT},
    checks={
        "estimated_stock": "estimated_stock >= 0",
        "predicted_demand": "predicted_demand IS NULL OR predicted_demand >= 0",
        "stockout_risk_level": "stockout_risk_level IN (0, 1, 2)",
    },
    parents=(SCHOOLS, CATEGORIES),
)

STORE_TABLES = (
    SCHOOLS,
    SUPPLIERS,
    CATEGORIES,
    INGREDIENTS,
    RECIPES,
    MEAL_RECORDS,
    CONTRACTS,
    DELIVERIES,
    INVENTORY_LOG,
)

"""Table paths, column mappings, schemas and loaders for the insurer dataset."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tieout.functions import parsing
from tieout.functions.names import quoted
from tieout.plans.alignment import TablePair, align
from tieout.plans.concurrency import run_concurrently
from tieout.sources.catalog import CatalogTable
from tieout.sources.delimited import ExportLayout
from tieout.sources.feed import ChangeFeed
from tieout.sources.files import ParquetTable
from tieout.sources.scratch import new_scratch_path

POLICY_KEY = ("version_id", "contract_id")
# The sales channel was intentionally recoded, so it differs in nearly every record.
RECODED_COLUMNS = ("channel_name",)

# Mappings from legacy to migrated column names.
EDITOR_MAP = {"editorlogin": "editor_login"}
HOLDER_MAP = {
    "holderid": "holder_id",
    "firstname": "given_name",
    "surname": "family_name",
    "birthdate": "birth_date",
    "taxno": "tax_no",
    "town": "city",
    "bonusclass": "bonus_class",
    "consentflag": "consent",
}

# Parsing formats for holder columns that are strings in the legacy table and typed in the migrated table.
HOLDER_FORMATS = {
    "birth_date": parsing.calendar_date("yyyy-MM-dd", "dd.MM.yyyy"),
    "bonus_class": parsing.unsigned_integer(9, "int"),
    "consent": parsing.boolean_flag("Y", "N"),
}

# Mapping from legacy sales channel codes to migrated values.
CHANNEL_TRANSLATION = (
    ("AGT", "agent"),
    ("BRK", "broker"),
    ("WWW", "online"),
    ("APP", "online"),
    ("BNK", "bank"),
    ("TEL", "phone"),
)

LEDGER_EXPORT = ExportLayout(
    fields={
        "contract_id": parsing.unsigned_integer(18),
        "booked_on": parsing.calendar_date("dd.MM.yyyy"),
        "entry_type": parsing.plain_text(),
        "amount": parsing.amount(10),
        "currency": parsing.plain_text(),
        "doc_ref": parsing.plain_text(),
    },
    total_field="amount",
)

_POSTING_SCHEMA = "contract_id bigint, booked_on date, entry_type string, amount decimal(12,2), currency string, doc_ref string"
_CLAIM_DETAILS = (
    "reserve double, perils array<string>, site struct<city:string,zone_no:int>, "
    "payouts array<struct<payee:string,cents:bigint>>, extras string, narrative string"
)
SCHEMAS = {
    "policy_new": (
        "version_id bigint, contract_id bigint, prev_version_id bigint, holder_id bigint, product_code string, "
        "status string, valid_from date, valid_to date, premium decimal(12,2), currency string, channel_name string, "
        "editor_login string, modified_at timestamp_ntz, remark string, load_batch string"
    ),
    "policy_old": (
        "version_id bigint, contract_id bigint, branchcode int, product_code string, channel_name string, "
        "holder_id bigint, status string, currency string, premium decimal(12,2), valid_from date, valid_to date, "
        "prev_version_id bigint, remark string, editorlogin string, modified_at timestamp_ntz"
    ),
    "posting_new": _POSTING_SCHEMA,
    "posting_old": _POSTING_SCHEMA,
    "clearing_new": _POSTING_SCHEMA,
    "clearing_old": _POSTING_SCHEMA,
    "posting_export": "file_name string, line_no int, raw_line string",
    "holder_new": (
        "holder_id bigint, given_name string, family_name string, birth_date date, tax_no string, email string, "
        "phone string, street string, city string, bonus_class int, consent boolean"
    ),
    "holder_old": (
        "holderid bigint, surname string, firstname string, street string, town string, birthdate string, "
        "taxno string, phone string, email string, bonusclass string, consentflag string"
    ),
    "holder_merges": "merge_id bigint, from_id bigint, to_id bigint, merged_at timestamp_ntz",
    "claim_new": (
        f"claim_id bigint, contract_id bigint, loss_date date, injured int, paid decimal(12,2), {_CLAIM_DETAILS}"
    ),
    "claim_old": (
        f"claim_id bigint, contract_id bigint, loss_date timestamp_ntz, injured bigint, paid double, {_CLAIM_DETAILS}"
    ),
    "policy_feed": (
        "event_id bigint, origin string, op string, version_id bigint, contract_id bigint, status string, "
        "premium decimal(12,2), event_time timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "diff_reviews": (
        "review_id bigint, version_id bigint, contract_id bigint, verdict string, reviewer string, "
        "reviewed_at timestamp_ntz"
    ),
}


def table(data_dir: str, table_name: str) -> ParquetTable:
    return ParquetTable(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return table(data_dir, table_name).read(spark, SCHEMAS[table_name])


def stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return table(data_dir, table_name).stream(spark, SCHEMAS[table_name])


def read_raw_tables(
    spark: SparkSession, data_dir: str, entity: str
) -> tuple[DataFrame, DataFrame]:
    """Read an entity's migrated and legacy tables with inferred schemas, for checks that report on columns."""
    return table(data_dir, f"{entity}_new").read(spark), table(
        data_dir, f"{entity}_old"
    ).read(spark)


def copies(
    spark: SparkSession, data_dir: str, entity: str, **align_options: Any
) -> TablePair:
    """Load and align ``<entity>_new`` (left) and ``<entity>_old`` (right)."""
    return align(
        read(spark, data_dir, f"{entity}_new"),
        read(spark, data_dir, f"{entity}_old"),
        **align_options,
    )


def load_policies(
    spark: SparkSession, data_dir: str, **align_options: Any
) -> TablePair:
    """Load the policy tables, excluding the recoded channel column unless ``ignore`` is overridden."""
    return copies(
        spark, data_dir, "policy", **{"ignore": RECODED_COLUMNS, **align_options}
    )


def load_keyed_policies(
    spark: SparkSession, data_dir: str, **align_options: Any
) -> TablePair:
    return load_policies(spark, data_dir, keys=POLICY_KEY, **align_options)


def load_postings(
    spark: SparkSession, data_dir: str, **align_options: Any
) -> TablePair:
    return copies(spark, data_dir, "posting", **align_options)


def holders(spark: SparkSession, data_dir: str, **align_options: Any) -> TablePair:
    """Load the policyholder tables, mapping legacy columns to their migrated names."""
    return copies(spark, data_dir, "holder", right_map=HOLDER_MAP, **align_options)


def load_keyed_claims(
    spark: SparkSession, data_dir: str, **align_options: Any
) -> TablePair:
    return copies(spark, data_dir, "claim", keys=["claim_id"], **align_options)


def policy_feed(events_df: DataFrame) -> ChangeFeed:
    return ChangeFeed(events_df, key=["version_id"], values=["status", "premium"])


def create_catalog_schema(spark: SparkSession) -> str:
    """Create an empty catalog schema in the shared scratch directory and return its name."""
    location = new_scratch_path(spark, "work")
    schema_name = location.rpartition("/")[2].replace("-", "_")
    spark.sql(
        f"CREATE SCHEMA {quoted(schema_name)} LOCATION {{folder}}", folder=location
    )
    return schema_name


def register_external_tables(
    spark: SparkSession, data_dir: str, entity: str
) -> tuple[CatalogTable, CatalogTable]:
    """Register an entity's migrated and legacy data as external tables in a new schema. No data is copied."""
    schema_name = create_catalog_schema(spark)
    left, right = (
        CatalogTable(schema_name, f"{entity}_{suffix}") for suffix in ("new", "old")
    )
    run_concurrently(
        spark,
        (
            partial(entry.attach, spark, table(data_dir, entry.name))
            for entry in (left, right)
        ),
    )
    return left, right

"""Star schema definitions: six dimensions, two transaction fact tables and the dead-letter queue (DLQ)."""

from claimstar.schemas.table import Table

NOT_APPLICABLE_KEY = -1

# SCD Type 2 columns. Each version is valid from effective_start to effective_end, inclusive.
_VERSION_COLUMNS = """effective_start date NOT NULL, effective_end date NOT NULL,
    is_current boolean NOT NULL, source_updated_at timestamp_ntz"""
_NOT_APPLICABLE_VERSION = {
    "effective_start": "DATE '1900-01-01'",
    "effective_end": "DATE '9999-12-31'",
    "is_current": "false",
}

DIM_DATE = Table(
    "dim_date",
    """date_key int NOT NULL, full_date date NOT NULL,
    day_of_week smallint NOT NULL, day_name string NOT NULL, day_of_month smallint NOT NULL,
    day_of_year smallint NOT NULL, week_of_year smallint NOT NULL,
    month_number smallint NOT NULL, month_name string NOT NULL, month_short string NOT NULL,
    quarter_number smallint NOT NULL, quarter_name string NOT NULL,
    year_number int NOT NULL, year_month string NOT NULL,
    is_weekend boolean NOT NULL, is_us_holiday boolean NOT NULL, holiday_name string""",
    unique=(("date_key",),),
)

DIM_PLAN = Table(
    "dim_plan",
    """plan_key int NOT NULL, plan_id string NOT NULL, plan_name string NOT NULL,
    plan_type string, annual_deductible decimal(10,2), oop_max decimal(10,2), is_active boolean NOT NULL""",
    unique=(("plan_key",), ("plan_id",)),
    defaults={"is_active": "true"},
    not_applicable={
        "plan_key": str(NOT_APPLICABLE_KEY),
        "plan_id": "'N/A'",
        "plan_name": "'Not Applicable'",
        "plan_type": "'N/A'",
        "annual_deductible": "0",
        "oop_max": "0",
    },
)

DIM_DIAGNOSIS = Table(
    "dim_diagnosis",
    """diagnosis_key int NOT NULL, diagnosis_code string NOT NULL, diagnosis_desc string NOT NULL,
    diagnosis_category string, icd_chapter string, is_active boolean NOT NULL""",
    unique=(("diagnosis_key",), ("diagnosis_code",)),
    defaults={"is_active": "true"},
    not_applicable={
        "diagnosis_key": str(NOT_APPLICABLE_KEY),
        "diagnosis_code": "'N/A'",
        "diagnosis_desc": "'Not Applicable'",
        "diagnosis_category": "'N/A'",
        "icd_chapter": "'N/A'",
    },
)

DIM_PROCEDURE = Table(
    "dim_procedure",
    """procedure_key int NOT NULL, procedure_code string NOT NULL, procedure_desc string NOT NULL,
    procedure_category string, is_active boolean NOT NULL""",
    unique=(("procedure_key",), ("procedure_code",)),
    defaults={"is_active": "true"},
    not_applicable={
        "procedure_key": str(NOT_APPLICABLE_KEY),
        "procedure_code": "'N/A'",
        "procedure_desc": "'Not Applicable'",
        "procedure_category": "'N/A'",
    },
)

DIM_MEMBER = Table(
    "dim_member",
    f"""member_key bigint NOT NULL, member_id string NOT NULL, first_name string, last_name string,
    date_of_birth date, gender string, state string, zip_code string,
    plan_id string, plan_name string, plan_type string, enrollment_date date, {_VERSION_COLUMNS}""",
    unique=(("member_key",),),
    versions_of="member_id",
    merge_key=("member_id",),
    not_applicable={
        "member_key": str(NOT_APPLICABLE_KEY),
        "member_id": "'N/A'",
        "first_name": "'Not Applicable'",
        "last_name": "'Not Applicable'",
        "plan_id": "'N/A'",
        "plan_name": "'Not Applicable'",
        "plan_type": "'N/A'",
        **_NOT_APPLICABLE_VERSION,
    },
)

DIM_PROVIDER = Table(
    "dim_provider",
    f"""provider_key bigint NOT NULL, provider_id string NOT NULL, provider_name string NOT NULL,
    provider_type string, specialty string, network_status string, state string, zip_code string,
    {_VERSION_COLUMNS}""",
    unique=(("provider_key",),),
    versions_of="provider_id",
    merge_key=("provider_id",),
    not_applicable={
        "provider_key": str(NOT_APPLICABLE_KEY),
        "provider_id": "'N/A'",
        "provider_name": "'Not Applicable'",
        "provider_type": "'N/A'",
        "specialty": "'N/A'",
        "network_status": "'N/A'",
        **_NOT_APPLICABLE_VERSION,
    },
)

FACT_CLAIM = Table(
    "fact_claim",
    """claim_key bigint NOT NULL, claim_id string NOT NULL,
    date_key int NOT NULL, member_key bigint NOT NULL, provider_key bigint NOT NULL,
    service_date date NOT NULL, processed_date date NOT NULL,
    claim_type string, claim_status string NOT NULL, denial_reason string,
    total_billed decimal(12,2) NOT NULL, total_allowed decimal(12,2) NOT NULL,
    total_paid decimal(12,2) NOT NULL, member_liability decimal(12,2) NOT NULL,
    line_count smallint NOT NULL, etl_loaded_at timestamp_ntz NOT NULL, service_year int NOT NULL""",
    unique=(("claim_key",), ("claim_id",)),
    parents={
        "date_key": DIM_DATE,
        "member_key": DIM_MEMBER,
        "provider_key": DIM_PROVIDER,
    },
    defaults={
        "total_billed": "0",
        "total_allowed": "0",
        "total_paid": "0",
        "member_liability": "0",
        "line_count": "0",
    },
    partition_by=("service_year",),
    load_stamp="etl_loaded_at",
)

# claim_line_key is derived from the claim key and line number, so its unique constraint also covers that pair.
# The *_listed flags distinguish an unknown code from a listed 'N/A' code, since both map to the not-applicable row.
FACT_CLAIM_LINE = Table(
    "fact_claim_line",
    """claim_line_key bigint NOT NULL, claim_key bigint NOT NULL,
    claim_id string NOT NULL, claim_line_number smallint NOT NULL,
    date_key int NOT NULL, procedure_key int NOT NULL, diagnosis_key int NOT NULL,
    service_date date NOT NULL, place_of_service string, units decimal(8,2) NOT NULL,
    billed_amount decimal(12,2) NOT NULL, allowed_amount decimal(12,2) NOT NULL,
    paid_amount decimal(12,2) NOT NULL, member_amount decimal(12,2) NOT NULL,
    procedure_listed boolean NOT NULL, diagnosis_listed boolean NOT NULL,
    etl_loaded_at timestamp_ntz NOT NULL, service_year int NOT NULL""",
    unique=(("claim_line_key",),),
    parents={
        "claim_key": FACT_CLAIM,
        "date_key": DIM_DATE,
        "procedure_key": DIM_PROCEDURE,
        "diagnosis_key": DIM_DIAGNOSIS,
    },
    defaults={
        "procedure_key": str(NOT_APPLICABLE_KEY),
        "diagnosis_key": str(NOT_APPLICABLE_KEY),
        "units": "1",
        "member_amount": "0",
    },
    partition_by=("service_year",),
    load_stamp="etl_loaded_at",
)

DEAD_LETTERS = Table(
    "dlq_claim_load",
    """dlq_id bigint NOT NULL, claim_id string, error_type string, error_detail string,
    source_payload string, created_at timestamp_ntz""",
    unique=(("dlq_id",),),
)

# Latest outcome of each replayed DLQ record. Recovered records are removed from the DLQ but retained here.
REPLAY_OUTCOMES = Table(
    "dlq_replay_outcomes",
    """dlq_id bigint NOT NULL, claim_id string, record_type string NOT NULL, first_error string,
    latest_outcome string NOT NULL, service_date date, paid decimal(12,2)""",
    merge_key=("dlq_id",),
)

DIMENSIONS = (
    DIM_DATE,
    DIM_PLAN,
    DIM_DIAGNOSIS,
    DIM_PROCEDURE,
    DIM_MEMBER,
    DIM_PROVIDER,
)
STAR_TABLES = (*DIMENSIONS, FACT_CLAIM, FACT_CLAIM_LINE, DEAD_LETTERS)

# Column holding the insurer-paid amount in each fact table.
PAID_COLUMN = {FACT_CLAIM: "total_paid", FACT_CLAIM_LINE: "paid_amount"}

"""Table definitions for the source claims system.

Extracts of these tables do not enforce constraints. The constraints declared here are used by
audits and to validate incoming batches.
"""

from claimstar.schemas.table import Table

PLAN_TYPES = Table(
    "plan_types",
    """plan_id string NOT NULL, plan_name string NOT NULL, plan_type string NOT NULL,
    annual_deductible decimal(10,2), oop_max decimal(10,2), created_at timestamp_ntz""",
    unique=(("plan_id",),),
)

DIAGNOSIS_CODES = Table(
    "diagnosis_codes",
    "diagnosis_code string NOT NULL, description string NOT NULL, chapter string",
    unique=(("diagnosis_code",),),
)

PROCEDURE_CODES = Table(
    "procedure_codes",
    "procedure_code string NOT NULL, description string NOT NULL, category string",
    unique=(("procedure_code",),),
)

MEMBERS = Table(
    "members",
    """member_id string NOT NULL, first_name string, last_name string, date_of_birth date,
    gender string, state string, zip_code string, enrollment_date date NOT NULL,
    updated_at timestamp_ntz""",
    unique=(("member_id",),),
)

MEMBER_PLAN_HISTORY = Table(
    "member_plan_history",
    """member_plan_id bigint NOT NULL, member_id string NOT NULL, plan_id string NOT NULL,
    effective_date date NOT NULL, end_date date, updated_at timestamp_ntz""",
    unique=(("member_plan_id",), ("member_id", "effective_date")),
    parents={"member_id": MEMBERS, "plan_id": PLAN_TYPES},
)

PROVIDERS = Table(
    "providers",
    """provider_id string NOT NULL, provider_name string NOT NULL, provider_type string,
    specialty string, state string, zip_code string, updated_at timestamp_ntz""",
    unique=(("provider_id",),),
)

PROVIDER_NETWORK_HISTORY = Table(
    "provider_network_history",
    """provider_network_id bigint NOT NULL, provider_id string NOT NULL,
    network_status string NOT NULL, effective_date date NOT NULL, end_date date,
    updated_at timestamp_ntz""",
    unique=(("provider_network_id",),),
    parents={"provider_id": PROVIDERS},
)

CLAIM_COLUMNS = """claim_id string NOT NULL, member_id string NOT NULL, provider_id string NOT NULL,
    service_date date NOT NULL, processed_date date NOT NULL, claim_type string,
    claim_status string NOT NULL, denial_reason string,
    total_billed decimal(12,2) NOT NULL, total_allowed decimal(12,2) NOT NULL,
    total_paid decimal(12,2) NOT NULL, member_liability decimal(12,2) NOT NULL,
    line_count smallint NOT NULL"""

CLAIMS = Table(
    "claims",
    f"{CLAIM_COLUMNS}, updated_at timestamp_ntz",
    unique=(("claim_id",),),
    parents={"member_id": MEMBERS, "provider_id": PROVIDERS},
    max_lengths={
        "claim_id": 30,
        "member_id": 20,
        "provider_id": 20,
        "claim_type": 20,
        "claim_status": 20,
        "denial_reason": 100,
    },
)

CLAIM_LINES = Table(
    "claim_lines",
    """claim_line_id bigint NOT NULL, claim_id string NOT NULL, line_number smallint NOT NULL,
    service_date date NOT NULL, procedure_code string, diagnosis_code string,
    place_of_service string, units decimal(8,2),
    billed_amount decimal(12,2) NOT NULL, allowed_amount decimal(12,2) NOT NULL,
    paid_amount decimal(12,2) NOT NULL, member_amount decimal(12,2)""",
    unique=(("claim_line_id",), ("claim_id", "line_number")),
    parents={
        "claim_id": CLAIMS,
        "procedure_code": PROCEDURE_CODES,
        "diagnosis_code": DIAGNOSIS_CODES,
    },
)

SOURCE_TABLES = (
    PLAN_TYPES,
    DIAGNOSIS_CODES,
    PROCEDURE_CODES,
    MEMBERS,
    MEMBER_PLAN_HISTORY,
    PROVIDERS,
    PROVIDER_NETWORK_HISTORY,
    CLAIMS,
    CLAIM_LINES,
)

# Prior snapshots of the tables that the claims system overwrites in place.
MEMBERS_PRIOR = Table("members_prior", MEMBERS.ddl, unique=MEMBERS.unique)

REFERENCE_PRIOR = Table(
    "reference_prior",
    """code string NOT NULL, source_table string NOT NULL, description string NOT NULL,
    category string, annual_deductible decimal(10,2), oop_max decimal(10,2)""",
    unique=(("code", "source_table"),),
)

# Raw, unvalidated claim headers. The feed may contain duplicate deliveries.
CLAIM_FEED = Table(
    "claim_feed",
    """delivery_id bigint NOT NULL, received_at timestamp_ntz NOT NULL,
    claim_id string, member_id string, provider_id string, service_date date, processed_date date,
    claim_type string, claim_status string, denial_reason string,
    total_billed decimal(12,2), total_allowed decimal(12,2), total_paid decimal(12,2),
    member_liability decimal(12,2), line_count smallint""",
)

READABLE_TABLES = {
    table.name: table
    for table in (*SOURCE_TABLES, MEMBERS_PRIOR, REFERENCE_PRIOR, CLAIM_FEED)
}

# Maps each header amount column to the line amount column that rolls up to it.
HEADER_TO_LINE_AMOUNT_COLUMNS = {
    "total_billed": "billed_amount",
    "total_allowed": "allowed_amount",
    "total_paid": "paid_amount",
    "member_liability": "member_amount",
}

"""Factories for synthetic source rows with typical defaults that tests override as needed."""


def member(member_id="M1", **overrides):
    return {
        "member_id": member_id,
        "last_name": "Bo",
        "state": "QA",
        "enrollment_date": "2025-01-01",
    } | overrides


def plan_row(
    row_id=1, member_id="M1", plan_id="A", effective_date="2025-01-01", **overrides
):
    return {
        "member_plan_id": row_id,
        "member_id": member_id,
        "plan_id": plan_id,
        "effective_date": effective_date,
    } | overrides


def provider(provider_id="P1", **overrides):
    return {
        "provider_id": provider_id,
        "provider_name": "Oak",
        "specialty": "Heart",
    } | overrides


def network_row(
    row_id=1,
    provider_id="P1",
    network_status="In-Network",
    effective_date="2025-01-01",
    **overrides
):
    return {
        "provider_network_id": row_id,
        "provider_id": provider_id,
        "network_status": network_status,
        "effective_date": effective_date,
    } | overrides


def claim(claim_id="C1", **overrides):
    return {
        "claim_id": claim_id,
        "member_id": "M1",
        "provider_id": "P1",
        "service_date": "2026-01-15",
        "processed_date": "2026-02-01",
        "claim_type": "Professional",
        "claim_status": "Paid",
        "total_billed": "200.00",
        "total_allowed": "120.00",
        "total_paid": "100.00",
        "member_liability": "20.00",
        "line_count": 1,
    } | overrides


def line(claim_id="C1", line_number=1, **overrides):
    return {
        "claim_line_id": 0,
        "claim_id": claim_id,
        "line_number": line_number,
        "service_date": "2026-01-15",
        "procedure_code": "X1",
        "diagnosis_code": "A10.1",
        "units": "1",
        "billed_amount": "200.00",
        "allowed_amount": "120.00",
        "paid_amount": "100.00",
        "member_amount": "20.00",
    } | overrides


def delivery(delivery_id, claim_id="C1", **overrides):
    return {"delivery_id": delivery_id, "received_at": "2026-07-07 08:00"} | claim(
        claim_id, **overrides
    )


def minimal_source(**tables):
    """Return source rows with one valid member, provider, plan and code of each type, and no claims."""
    return {
        "plan_types": [{"plan_id": "A", "plan_name": "Plan A", "plan_type": "HMO"}],
        "diagnosis_codes": [
            {"diagnosis_code": "A10.1", "description": "a diagnosis", "chapter": "one"}
        ],
        "procedure_codes": [
            {"procedure_code": "X1", "description": "a procedure", "category": "one"}
        ],
        "members": [member()],
        "member_plan_history": [plan_row()],
        "providers": [provider()],
        "provider_network_history": [network_row()],
    } | tables

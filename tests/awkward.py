"""Synthetic input tables, sampled from small pools of edge-case values so that duplicates and ties are common."""

from __future__ import annotations

from datetime import date, datetime
from random import Random

from dealscope.sources.schemas import SCHEMAS, column_types

ROW_COUNTS = {
    "crm_accounts": 40,
    "crm_contacts": 30,
    "crm_users": 30,
    "crm_opportunities": 500,
    "crm_line_items": 500,
    "crm_stage_history": 1200,
    "crm_activities": 1200,
    "crm_contracts": 120,
    "crm_products": 15,
    "ml_predictions": 900,
    "llm_responses": 400,
    "deal_embeddings": 240,
}

# Prefix and cardinality of each ID column.
ID_SPECS = {
    "account_id": ("ACC", 25),
    "contact_id": ("CON", 15),
    "user_id": ("USR", 14),
    "manager_id": ("USR", 14),
    "opportunity_id": ("OPP", 260),
    "line_item_id": ("LI", 350),
    "stage_history_id": ("SH", 900),
    "activity_id": ("ACT", 900),
    "contract_id": ("CON", 90),
    "product_id": ("PRD", 9),
}

DATES = [
    "2014-12-31",
    "2015-01-01",
    "2022-03-17",
    "2022-03-18",
    "2023-02-28",
    "2023-12-30",
    "2023-12-31",
    "2024-02-15",
    "2024-02-29",
    "2024-10-02",
    "2024-11-01",
    "2024-12-16",
    "2024-12-17",
    " 2024-12-31 ",
    "2025-01-05",
    "2026-01-01",
]
INVALID_DATES = [
    "",
    "TBD",
    "2023-02-30",
    "2024-1-1",
    "2024",
    "2024-01-01T10",
    "2024-01-01\n",
]
TEXTS = [
    "",
    " ",
    "a",
    "A ",
    " b",
    "é",
    "\U0001f600",
    "￮",
    'x,"y"\\',
    "two\nlines",
    "tab\t",
    "\xa0a",
]
FLAGS = [0, 0, 1, 1, 1, 2]
TIMESTAMPS = [
    datetime(2024, 12, 17, 6),
    datetime(2024, 12, 31, 0),
    datetime(2024, 12, 31, 23, 59, 59, 999999),
]

# Synthetic LLM responses.
REPLIES = [
    "PROBABILITY: 0.7\nREASONING: Fine.",
    "probability:40%\nreasoning:\n  Two\nlines.\nNote: rest",
    "",
    " \n",
    "PROBABILITY: high\nPROBABILITY: 1\nREASONING:",
    "REASONING: \t",
    "**PROBABILITY:** 0.9",
    "PROBABILITY: 0.69996",
    "REASONING:\nPROBABILITY: 12.345",
    "PROBABILITY: 0.00005 REASONING: " + "\U0001f600" * 1200,
    "PROBABILITY: 250.",
]

VALUES_BY_COLUMN = {
    "division": [
        "TalentEdge",
        " talentedge ",
        "PULSEMEDIA",
        "BrandVault",
        "CreativeMotion",
        "XR",
        "xr",
        "",
        "XR\t",
    ],
    "region": ["NA", " eu", "North America", "apac", ""],
    "deal_type": ["New", "New Business", "Renewal ", "upsell", "Cross-sell"],
    "to_stage": [
        "Lead",
        "Qualified Lead",
        "Opportunity",
        "Negotiation",
        " Negotiation",
        "negotiation",
        "Closed Won",
    ],
    "activity_type": ["Email", "email", "Phone Call ", "In-Person Meeting", "Demo"],
    "outcome": ["Positive", "NEGATIVE", "positive, then negative", "none", ""],
    "duration_minutes": [
        "30.0",
        " 45 ",
        "22.5",
        "-2.5",
        "n/a",
        "1e3",
        "2147483647.4",
        "2147483647.5",
        ".5",
        "+1",
    ],
    "line_item_type": [
        "Usage Rights",
        "usage rights ",
        "Minimum Guarantee",
        "Amgen",
        "Fee",
        "",
    ],
    "amount": [0.0, -50.0, 100.0, 100.0, 2500.25, 1e9],
    "discount_pct": [0.0, -1.0, 5.0, 10.0, 15.0, 25.0, 25.1, 30.0, 120.0],
    "is_won": [0, 0, 0, 1, 1, 1, 1, 2, None, None],
    "fiscal_year": [2021, 2022, 2023, 2024],
    "account_tier": [0, 1, 2, 3, 4],
    "seniority_level": [1, 2, 3, 4, 5, 6],
    "days_in_stage": [-3, 0, 10, 21, 35, None],
    "model_version": ["v9", "v10"],
    "win_probability": [
        0.0,
        0.05,
        0.29,
        0.3,
        0.35,
        0.38,
        0.45,
        0.57,
        0.6,
        0.7,
        0.75,
        0.95,
        1.0,
    ],
    "probability_band": ["HIGH", "MEDIUM", "LOW", "MED", "low"],
    "response_text": REPLIES,
}
VALUES_BY_TYPE = {
    "string": TEXTS,
    "int": FLAGS,
    "double": [-1.5, 0.0, 10.0, 99.75],
    "boolean": [True, False],
    "date": [date(2024, 2, 29), date(2024, 12, 17), date(2024, 12, 31)],
    "timestamp_ntz": TIMESTAMPS,
}
NON_NULL_COLUMNS = {
    "model_version",
    "prediction_date",
    "win_probability",
    "model_name",
    "requested_at",
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = {
        table: [
            _random_row(rng, table, row_index) for row_index in range(ROW_COUNTS[table])
        ]
        for table in SCHEMAS
    }
    for table, rows in tables.items():
        if table != "deal_embeddings":
            rows += rng.sample(rows, len(rows) // 10)
        if table not in ("deal_embeddings", "llm_responses"):
            rows += [
                _make_conflicting_row(rng, table, row)
                for row in rng.sample(rows, len(rows) // 4)
            ]
        rng.shuffle(rows)
    return tables


def _make_conflicting_row(rng: Random, table: str, row: dict) -> dict:
    """Return a copy of ``row`` with one non-key column resampled and, for CRM tables, its ID possibly lowercased."""
    key_col, *value_cols = row
    changed_col = rng.choice(value_cols)
    key_value = (
        rng.choice([row[key_col], row[key_col].lower()])
        if table.startswith("crm_")
        else row[key_col]
    )
    return {
        **row,
        key_col: key_value,
        changed_col: _random_row(rng, table, 0)[changed_col],
    }


def _random_row(rng: Random, table: str, row_index: int) -> dict:
    if table == "deal_embeddings":
        return {"opportunity_id": f"OPP-{row_index}", "embedding": _random_vector(rng)}
    row = {}
    for position, (column, data_type) in enumerate(column_types(table).items()):
        required = (
            position == 0
            or column in NON_NULL_COLUMNS
            or (table, column) == ("llm_responses", "opportunity_id")
        )
        if column == "request_id":
            row[column] = row_index
        else:
            row[column] = (
                None
                if not required and rng.random() < 0.08
                else _random_value(rng, column, data_type)
            )
    return row


def _random_value(rng: Random, column: str, data_type: str) -> object:
    if column.endswith("_id"):
        prefix, cardinality = next(
            spec for name, spec in ID_SPECS.items() if column.endswith(name)
        )
        id_value = f"{prefix}-{0 if rng.random() < 0.1 else rng.randrange(cardinality)}"
        return f" {id_value.lower()} " if rng.random() < 0.1 else id_value
    if data_type == "string" and "date" in column.split("_"):
        return rng.choice(INVALID_DATES if rng.random() < 0.08 else DATES)
    return rng.choice(VALUES_BY_COLUMN.get(column) or VALUES_BY_TYPE[data_type])


def _random_vector(rng: Random) -> list | None:
    invalid_vectors = [
        None,
        [0.0] * 64,
        [1.0] * 32,
        [None] + [1.0] * 63,
        [float("nan")] * 64,
        [float("-inf")] + [1.0] * 63,
    ]
    if rng.random() < 0.1:
        return rng.choice(invalid_vectors)
    direction_rng = Random(rng.randrange(40))
    scale = rng.choice([1, 2, 4])
    return [direction_rng.gauss(0, 1) * scale for _ in range(64)]

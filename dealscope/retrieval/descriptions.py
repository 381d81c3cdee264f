"""Render deal features as natural-language descriptions. A description never includes the deal's own outcome."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dealscope.functions.grading import grade
from dealscope.functions.sql import label_decode, literal, map_values
from dealscope.operators.joins import lookup_join
from dealscope.vocabulary import (
    DEAL_TYPE_CODES,
    DEAL_TYPE_NAMES,
    DIVISIONS,
    REGION_CODES,
    REGION_NAMES,
    SENIORITY_NAMES,
)


@dataclass(frozen=True)
class GradingScale:
    """Grades ordered from best to worst: one per threshold, plus a fallback for values that meet none."""

    comparison: str
    limits: tuple[float, ...]
    remarks: tuple[str, ...]

    def grade(self, value: str) -> str:
        return grade(value, self.comparison, self.limits)

    def remark(self, value: str) -> str:
        return label_decode(self.grade(value), self.remarks, first=1)


DISCOUNT_SCALE = GradingScale(
    "<",
    (10, 20, 30),
    ("firm pricing", "usual concession", "steep concession", "extreme concession"),
)
VELOCITY_SCALE = GradingScale(
    ">", (1.1, 0.8, 0.5), ("ahead of its division", "on pace", "lagging", "far behind")
)
AGENT_PERFORMANCE_SCALE = GradingScale(
    ">", (0.5, 0.4, 0.3), ("top form", "good form", "weak form", "very weak form")
)
NEGOTIATION_SCALE = GradingScale(
    "<", (10, 21, 35), ("brief", "ordinary", "drawn out", "stuck")
)
ENGAGEMENT_SCALE = GradingScale(">", (0.6, 0.3), ("lively", "steady", "fading"))
REVISIONS_SCALE = GradingScale("<=", (3,), ("few redrafts", "many redrafts"))

LABELS = {
    "division": label_decode("division_encoded", DIVISIONS, otherwise="Unknown"),
    "region": label_decode("region_encoded", REGION_NAMES, otherwise="Unknown"),
    "deal_type": label_decode(
        "deal_type_encoded", DEAL_TYPE_NAMES, otherwise="New Business"
    ),
    "seniority": label_decode(
        "agent_seniority_level", SENIORITY_NAMES, first=1, otherwise="Mid-level"
    ),
}

# Line format: "<label>: <value>" or "<label>: <value> | <remark>".
VALUE_MARK, REMARK_MARK = ": ", " | "
_LINE_BREAKS = r"\R+"


def signal_grades(features: DataFrame, deals: DataFrame) -> DataFrame:
    """Return each deal's decoded category labels and signal grades.

    The feature table stores the discount as a fraction, so ``discount_grade`` is almost always 1.
    ``discount_percent_grade`` uses the percentage from the cleaned deal, consistent with the descriptions.
    """
    discounts = deals.selectExpr("opportunity_id", "discount_pct AS discount_percent")
    return features.join(discounts, "opportunity_id").selectExpr(
        "opportunity_id",
        *(f"{label_expr} AS {name}" for name, label_expr in LABELS.items()),
        f"{DISCOUNT_SCALE.grade('discount_pct')} AS discount_grade",
        f"{DISCOUNT_SCALE.grade('discount_percent')} AS discount_percent_grade",
        f"{VELOCITY_SCALE.grade('deal_velocity_score')} AS velocity_grade",
        f"{AGENT_PERFORMANCE_SCALE.grade('agent_trailing_12m_win_rate')} AS agent_grade",
        f"{NEGOTIATION_SCALE.grade('days_in_negotiation_stage')} AS negotiation_grade",
        f"{ENGAGEMENT_SCALE.grade('engagement_score')} AS engagement_grade",
    )


def with_description(
    features: DataFrame, deals: DataFrame, users: DataFrame
) -> DataFrame:
    """Add a ``description`` column to the feature rows.

    Division, region, deal type and the agent's specialist flag come from the cleaned deals and users, because the
    feature table encodes them by exact code match and would report most regions as unknown.
    """
    agents = users.selectExpr("user_id AS owner_user_id", "division AS agent_division")
    deal_attributes = lookup_join(deals, agents, "owner_user_id").selectExpr(
        "opportunity_id",
        f"{_code_to_name_sql('division', DIVISIONS, DIVISIONS)} AS _division",
        f"{_code_to_name_sql('region', REGION_CODES, REGION_NAMES)} AS _region",
        f"{_code_to_name_sql('deal_type', DEAL_TYPE_CODES, DEAL_TYPE_NAMES)} AS _deal_type",
        "int(nullif(agent_division, '') = upper(division)) AS _is_specialist",
    )
    seniority_expr = label_decode("agent_seniority_level", SENIORITY_NAMES, first=1)
    sections = {
        "DEAL SUMMARY": [
            _format_line("Division", "_division"),
            _format_line("Region", "_region"),
            _format_line("Kind of deal", "_deal_type"),
            _format_line("Renews a contract", _format_yes_no("is_renewal")),
            _format_line("Amount in USD", "format_number(deal_value_raw, 0)"),
            _format_line(
                "Discount",
                _format_percent("discount_pct", 1),
                DISCOUNT_SCALE.remark("round(discount_pct * 100, 9)"),
            ),
            _format_line("Age in days", "total_days_in_funnel"),
            _format_line(
                "Days negotiating",
                "days_in_negotiation_stage",
                NEGOTIATION_SCALE.remark("days_in_negotiation_stage"),
            ),
            _format_line(
                "Relative speed",
                "round(deal_velocity_score, 2)",
                VELOCITY_SCALE.remark("deal_velocity_score"),
            ),
            _format_line("Priced lines", "line_item_count"),
            _format_line("Complexity", "deal_complexity_score"),
            _format_line("Steps back in the funnel", "stage_regression_count"),
            _format_line(
                "Contract redrafts",
                "contract_revision_count",
                REVISIONS_SCALE.remark("contract_revision_count"),
            ),
            _format_line(
                "Opened near a quarter end",
                _format_yes_no("is_fiscal_quarter_end_period"),
            ),
        ],
        "AGENT PROFILE": [
            _format_line(
                "Level", f"coalesce({seniority_expr}, string(agent_seniority_level))"
            ),
            _format_line(
                "Win rate in the past year",
                _format_percent("agent_trailing_12m_win_rate"),
                AGENT_PERFORMANCE_SCALE.remark("agent_trailing_12m_win_rate"),
            ),
            _format_line("Deals in hand", "agent_current_open_deals"),
            _format_line("Sells in own division", _format_yes_no("_is_specialist")),
        ],
        "CLIENT PROFILE": [
            _format_line(
                "Tier",
                label_decode(
                    "account_tier", ("top", "middle"), first=1, otherwise="small or new"
                ),
            ),
            _format_line("First-time buyer", _format_yes_no("client_is_new")),
            _format_line(
                "Win rate with this client", _format_percent("client_win_rate")
            ),
            _format_line("Days since its last decision", "client_days_since_last_deal"),
        ],
        "ENGAGEMENT SIGNALS": [
            _format_line("Mails, calls and meetings", "total_activities"),
            _format_line("Days of silence", "days_since_last_activity"),
            _format_line(
                "Share in the last two weeks",
                _format_percent("engagement_score"),
                ENGAGEMENT_SCALE.remark("engagement_score"),
            ),
            _format_line(
                "Share that went well", _format_percent("positive_activity_ratio")
            ),
        ],
    }
    section_exprs = (
        f"concat_ws('\\n', '{heading}:', {', '.join(lines)})"
        for heading, lines in sections.items()
    )
    description_expr = f"concat_ws('\\n\\n', {', '.join(section_exprs)}) AS description"
    return features.join(deal_attributes, "opportunity_id", "left").selectExpr(
        *features.columns, description_expr
    )


def _code_to_name_sql(column: str, codes: Sequence[str], names: Sequence[str]) -> str:
    """Build SQL that maps a known code or name to its display name, case-insensitively.

    Unmapped values pass through with line breaks replaced by spaces.
    """
    name_lookup = {
        alias.upper(): name
        for code, name in zip(codes, names)
        for alias in (code, name)
    }
    single_line_expr = f"regexp_replace({column}, {literal(_LINE_BREAKS)}, ' ')"
    return f"coalesce({map_values(f'upper({column})', name_lookup)}, nullif({single_line_expr}, ''))"


def _format_line(label: str, value: str, remark: str | None = None) -> str:
    text_expr = (
        f"concat({value}, {literal(REMARK_MARK)}, {remark})"
        if remark
        else f"string({value})"
    )
    return f"concat({literal(label + VALUE_MARK)}, coalesce({text_expr}, 'not known'))"


def _format_percent(fraction: str, decimals: int = 0) -> str:
    return f"concat(format_number({fraction} * 100, {decimals}), '%')"


def _format_yes_no(flag: str) -> str:
    return f"CASE WHEN {flag} = 0 THEN 'no' WHEN {flag} != 0 THEN 'yes' END"

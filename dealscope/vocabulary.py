"""Categorical values used by the CRM, listed in encoding order."""

DIVISIONS = ("TalentEdge", "CreativeMotion", "PulseMedia", "BrandVault")

REGION_CODES = ("NA", "EU", "IN", "APAC", "AU")
REGION_NAMES = ("North America", "Europe", "India", "Asia Pacific", "Australia")

DEAL_TYPE_CODES = ("New", "Renewal", "Upsell", "Cross-sell")
DEAL_TYPE_NAMES = ("New Business", "Renewal", "Upsell", "Cross-sell")

OPEN_STAGES = ("Lead", "Qualified Lead", "Opportunity", "Negotiation")
CLOSED_STAGES = ("Closed Won", "Closed Lost")

# Seniority levels 1 to 5: full names for descriptions and short labels for charts.
SENIORITY_NAMES = ("Junior", "Mid-level", "Senior", "Director", "VP/Head")
SENIORITY_LABELS = ("Junior", "Mid", "Senior", "Director", "VP/Head")

BANDS = ("HIGH", "MEDIUM", "LOW")

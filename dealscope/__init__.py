"""CRM analytics on Spark: a tested warehouse, win-probability scoring and sales reports."""

from dealscope.plans.models import Models
from dealscope.session import build_session
from dealscope.settings import Settings
from dealscope.sources.store import Store

__all__ = ["Models", "Settings", "Store", "build_session"]

"""Profile the feature table before training."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealscope.learning import profiling
from dealscope.plans.models import Models
from dealscope.session import map_concurrently
from dealscope.sources.store import Store


def profile_features(models: Models, store: Store) -> DataFrame:
    """Overwrite the five reports in the ``profile`` layer and return split sizes and class balance."""
    features = models.stored("deal_features")
    deals = models.stg_opportunities
    users = models.stg_users
    reports = {
        "outcomes_by_fiscal_year": lambda: profiling.outcomes_by_fiscal_year(deals),
        "feature_distributions": lambda: profiling.feature_distributions(features),
        "feature_missing_values": lambda: profiling.feature_missing_values(features),
        "feature_correlations": lambda: profiling.feature_correlations(features),
        "win_rate_by_segment": lambda: profiling.win_rate_by_segment(
            deals, users, models.settings
        ),
    }
    map_concurrently(
        store.spark,
        lambda name: store.table("profile", name).replace(reports[name]()),
        reports,
    )
    return profiling.split_sizes(features)

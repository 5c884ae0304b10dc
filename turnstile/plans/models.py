"""The model graph: what each model reads, which layer it belongs to, how it is built."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from turnstile.plans import intermediate, marts
from turnstile.plans.staging import STAGED_MODELS, stage
from turnstile.sources.tables import SourceSet

INTERMEDIATE_MODELS = ["int_sales_enriched", "int_user_stats"]
# dim_users comes before fct_sales so the fact's referential check can run as
# soon as the fact is written.
MART_MODELS = ["dim_users", "fct_sales", "mart_sales_by_category", "mart_top_events",
               "mart_venue_performance", "mart_user_segments"]
SNAPSHOT_MODELS = ["users_snapshot"]
ALL_MODELS = STAGED_MODELS + INTERMEDIATE_MODELS + MART_MODELS + SNAPSHOT_MODELS

LAYER_OF: dict[str, str] = {
    **{m: "staging" for m in STAGED_MODELS},
    **{m: "intermediate" for m in INTERMEDIATE_MODELS},
    **{m: "marts" for m in MART_MODELS},
    "users_snapshot": "snapshots",
}

INPUTS: dict[str, list[str]] = {
    **{m: [] for m in STAGED_MODELS},
    "int_sales_enriched": ["stg_sales", "stg_events", "stg_categories", "stg_venues", "stg_dates"],
    "int_user_stats": ["stg_users", "int_sales_enriched", "stg_listings"],
    "fct_sales": ["int_sales_enriched"],
    "dim_users": ["int_user_stats"],
    "mart_sales_by_category": ["fct_sales"],
    "mart_top_events": ["int_sales_enriched"],
    "mart_venue_performance": ["int_sales_enriched"],
    "mart_user_segments": ["int_user_stats"],
    "users_snapshot": ["stg_users"],
}

BUILDERS: dict[str, Callable[[Mapping[str, DataFrame]], DataFrame]] = {
    "int_sales_enriched": lambda m: intermediate.int_sales_enriched(
        m["stg_sales"], m["stg_events"], m["stg_categories"], m["stg_venues"], m["stg_dates"]),
    "int_user_stats": lambda m: intermediate.int_user_stats(
        m["stg_users"], m["int_sales_enriched"], m["stg_listings"]),
    "fct_sales": lambda m: marts.fct_sales(m["int_sales_enriched"]),
    "dim_users": lambda m: marts.dim_users(m["int_user_stats"]),
    "mart_sales_by_category": lambda m: marts.mart_sales_by_category(m["fct_sales"]),
    "mart_top_events": lambda m: marts.mart_top_events(m["int_sales_enriched"]),
    "mart_venue_performance": lambda m: marts.mart_venue_performance(m["int_sales_enriched"]),
    "mart_user_segments": lambda m: marts.mart_user_segments(m["int_user_stats"]),
}


def build(model: str, inputs: Mapping[str, DataFrame]) -> DataFrame:
    """The logical plan of one derived model over its input models."""
    return BUILDERS[model](inputs)


class LazyModels(Mapping[str, DataFrame]):
    """Every derived model as an unwritten plan, built on first use.

    ``stored`` supplies models already written (read back from storage); the
    rest are plans over them and over the sources.
    """

    def __init__(self, sources: SourceSet, stored: Mapping[str, DataFrame] | None = None):
        self.sources = sources
        self._cache: dict[str, DataFrame] = dict(stored or {})

    def __getitem__(self, model: str) -> DataFrame:
        if model not in self._cache:
            if model in STAGED_MODELS:
                self._cache[model] = stage(self.sources, model)
            elif model in BUILDERS:
                self._cache[model] = build(model, {d: self[d] for d in INPUTS[model]})
            else:
                raise KeyError(model)
        return self._cache[model]

    def __iter__(self):
        return iter([m for m in ALL_MODELS if m in BUILDERS or m in STAGED_MODELS])

    def __len__(self) -> int:
        return len(list(iter(self)))

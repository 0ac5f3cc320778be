"""The warehouse model graph as lazy DataFrames: typed -> observations -> fact -> marts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from kpi_ledger.operators import fact as fact_ops
from kpi_ledger.operators import marts, normalize, quality


@dataclass
class Models:
    raw: DataFrame
    entity_map: DataFrame
    metric_dictionary: DataFrame

    @property
    def typed_extractions(self) -> DataFrame:
        return normalize.typed_extractions(self.raw, self.entity_map)

    @property
    def metric_observations(self) -> DataFrame:
        return normalize.metric_observations(self.raw, self.entity_map)

    @property
    def snapshot_fact(self) -> DataFrame:
        return fact_ops.snapshot_fact(self.metric_observations)

    @property
    def dim_company(self) -> DataFrame:
        return marts.dim_company(self.typed_extractions)

    @property
    def dim_metric(self) -> DataFrame:
        return marts.dim_metric(self.metric_dictionary)

    def checked(self, fact: DataFrame | None = None, dim_company: DataFrame | None = None) -> dict[str, DataFrame]:
        """Models under test, by name; pass already-written tables to avoid recomputing them."""
        return {
            "metric_observations": self.metric_observations,
            "snapshot_fact": fact if fact is not None else self.snapshot_fact,
            "dim_company": dim_company if dim_company is not None else self.dim_company,
            "dim_metric": self.dim_metric,
            "entity_map": self.entity_map,
            "metric_dictionary": self.metric_dictionary,
        }

    def quality_report(self, fact: DataFrame | None = None, dim_company: DataFrame | None = None) -> DataFrame:
        return quality.quality_report(self.checked(fact, dim_company))

"""Shared parameters and table loading for the jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.bronze import BronzeTargets
from tarmac.session import new_work_dir
from tarmac.sources.feeds import read_source

# The run date the daily jobs are parameterised with by default, and its bucket.
RUN_DATE = dt.date(2026, 6, 1)
RUN_MONTH = "may2026"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_source(spark, folder, name)


@dataclass
class Warehouse:
    """Table locations of one daily run, below a root folder."""
    root: str

    @staticmethod
    def fresh(spark: SparkSession, purpose: str) -> "Warehouse":
        return Warehouse(new_work_dir(spark, purpose))

    def table(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    @property
    def bronze(self) -> BronzeTargets:
        return BronzeTargets(
            flights=self.table("bronze", "flight_schedule_data"),
            gpu_snapshot=self.table("bronze_bkp", "gpu_dataset_daily"),
            pca_snapshot=self.table("bronze_bkp", "pca_dataset_daily"),
            gpu_monthly=self.table("bronze", "gpu_dataset_monthly"),
            pca_monthly=self.table("bronze", "pca_dataset_monthly"),
            routes=self.table("bronze", "location_reference_data"),
        )

    @property
    def silver_usage(self) -> str:
        return self.table("silver", "bme_data")

    @property
    def silver_flights(self) -> str:
        return self.table("silver", "flight_schedule_data")

    @property
    def silver_routes(self) -> str:
        return self.table("silver", "location_reference_data")

    @property
    def gold(self) -> str:
        return self.table("gold", "comprehensive_analysis")

    @property
    def exports(self) -> str:
        return f"{self.root}/exports"

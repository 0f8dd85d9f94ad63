"""Lazy wiring of the silver layer over one data folder.

``Silver`` declares each silver table once, as a DataFrame derived from the
bronze table and the catalogues; nothing runs until a job writes or collects
a result, and Catalyst sees the whole plan, pruning columns down to the
bronze scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import dimensions as D
from ..operators import facts as FX
from ..params import DEFAULT, RunParams
from ..sources import tables


class Silver:
    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        params: RunParams = DEFAULT,
        bronze: DataFrame | None = None,
    ):
        if data_dir is None and bronze is None:
            raise ValueError("give a data folder or a bronze DataFrame")
        self.spark = spark
        self.data_dir = data_dir
        self.params = params
        self._bronze = bronze

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    @cached_property
    def bronze(self) -> DataFrame:
        return self._bronze if self._bronze is not None else tables.bronze(self.spark, self.data_dir)

    @cached_property
    def calendar(self) -> DataFrame:
        p = self.params
        return D.dim_date(self.spark, p.calendar_start, p.calendar_end, self.table(tables.HOLIDAYS))

    @cached_property
    def facts(self) -> DataFrame:
        p = self.params
        return FX.fact_bookings(self.bronze, p.calendar_start, p.calendar_end)

    @cached_property
    def customers(self) -> DataFrame:
        return D.dim_customer_initial(self.bronze)

    @cached_property
    def venues(self) -> DataFrame:
        return D.dim_venue(self.bronze)

    @cached_property
    def movies(self) -> DataFrame:
        return D.dim_movie(self.bronze)

    @cached_property
    def pass_plans(self) -> DataFrame:
        return D.dim_pass_plan(self.table(tables.PASS_PLANS))

    @cached_property
    def benefit_types(self) -> DataFrame:
        return D.dim_pass_benefit_type(self.table(tables.BENEFIT_TYPES))

    @cached_property
    def plan(self) -> dict | None:
        return FX.plan_constants(self.pass_plans)

    @cached_property
    def subscriptions(self) -> DataFrame:
        return FX.fact_pass_subscription(self.facts, self.plan, self.params.as_of)

    @cached_property
    def redemptions(self) -> DataFrame:
        return FX.fact_benefit_redemption(self.facts, self.subscriptions, self.benefit_types)

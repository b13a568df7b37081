"""Shared, lazily built inputs of the jobs over one source folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstar.operators import accounts, star
from bankstar.sources import BankSource


class StarInputs:
    """Source tables of one folder and the star tables derived from them.

    Nothing is computed until an action runs; each property builds its plan
    once, so jobs that need the bridge or a fact twice share the same plan.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source = BankSource(spark, source_dir)

    def table(self, name: str) -> DataFrame:
        return self.source.table(name)

    @cached_property
    def bridge(self) -> DataFrame:
        s = self.source
        return star.account_bridge(s.account, s.disp, s.card)

    @cached_property
    def profile(self) -> DataFrame:
        return accounts.account_profile(self.bridge)

    @cached_property
    def dim_district(self) -> DataFrame:
        return star.dim_district(self.source.district)

    @cached_property
    def dim_card(self) -> DataFrame:
        return star.dim_card(self.source.card)

    @cached_property
    def dim_client(self) -> DataFrame:
        return star.dim_client(self.source.client)

    @cached_property
    def dim_account(self) -> DataFrame:
        return star.dim_account(self.source.account)

    @cached_property
    def date_bounds(self) -> DataFrame:
        s = self.source
        return star.date_bounds(s.account, s.loan, s.trans)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.date_bounds)

    @cached_property
    def fact_trans(self) -> DataFrame:
        return star.fact_trans(self.source.trans, self.bridge)

    @cached_property
    def fact_loan(self) -> DataFrame:
        return star.fact_loan(self.source.loan, self.bridge)

    @cached_property
    def distinct_trans(self) -> DataFrame:
        return star.distinct_rows(self.source.trans.select(*star.TRANS_COLUMNS), "trans_id")

    @cached_property
    def distinct_loan(self) -> DataFrame:
        return star.distinct_rows(self.source.loan.select(*star.LOAN_COLUMNS), "loan_id")

    @cached_property
    def districted_profile(self) -> DataFrame:
        """Bridged accounts whose district is known, with name and region."""
        return self.profile.join(self.dim_district, "district_id")


def _client_ages(client: DataFrame) -> DataFrame:
    from bankstar.functions.clients import client_age
    return client.select("client_id", client_age("birth_number").alias("age"))


class FeatureInputs(StarInputs):
    """Star inputs plus the account-grain attributes the feature tables need."""

    @cached_property
    def client_ages(self) -> DataFrame:
        return _client_ages(self.source.client)

    @cached_property
    def enriched_bridge(self) -> DataFrame:
        """Bridge rows whose first holder is a known client, with the client's
        age and the account's frequency and packed opening day."""
        acct = self.source.account.select("account_id", "frequency",
                                          F.col("date").alias("account_date"))
        return (self.bridge.join(self.client_ages.withColumnRenamed("age", "client_age"),
                                 "client_id")
                .join(acct, "account_id"))

    @cached_property
    def enriched_profile(self) -> DataFrame:
        """One row per account of ``enriched_bridge`` whose district is known:
        client, age, frequency, district name and fact multiplicity."""
        prof = (self.enriched_bridge
                .groupBy("account_id", "district_id", "client_id", "client_age",
                         "frequency", "account_date")
                .agg(F.count(F.lit(1)).alias("fact_rows")))
        return prof.join(self.dim_district, "district_id")

"""Expose all models built from one set of raw tables as lazy DataFrames."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from claimlake.functions import as_yyyymmdd
from claimlake.models import marts, members, staging
from claimlake.operators.joins import broadcast_if_medium_sized, union_all
from claimlake.sources.manifest import (
    BENEFICIARY_SOURCES,
    CARRIER_SOURCES,
    CLAIM_SOURCES,
    INPATIENT,
    Source,
)
from claimlake.sources.raw import StreamingTables, ParquetTables, RawTables


@dataclass(frozen=True)
class ClaimsDataset:
    """Connects each model to its upstream inputs.

    If ``stored_fact`` is set, it reads the fact table for a range of claim start dates instead of recomputing it.
    ``stored_providers`` reads the provider dimension for all claims.
    """

    tables: RawTables
    stored_fact: Callable[[date, date], DataFrame] | None = None
    stored_providers: Callable[[], DataFrame] | None = None
    start_days: tuple[date, date] | None = None
    absent: frozenset[Source] = frozenset()

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Self:
        """Create a dataset from the Parquet tables in ``folder``."""
        return cls(ParquetTables(spark, folder))

    @classmethod
    def from_streams(
        cls, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ) -> Self:
        """Create a streaming dataset from the Parquet tables in ``folder``. Only row-level models are supported."""
        return cls(StreamingTables(spark, folder, files_per_batch))

    def starting_between(self, start_date: date, end_date: date) -> Self:
        """Prefilter claims by start date. The filter uses the raw numeric date to allow predicate pushdown."""
        earliest, latest = self.start_days or (start_date, end_date)
        return replace(
            self,
            start_days=(max(start_date, earliest), min(end_date, latest)),
            stored_providers=None,
        )

    def without(self, *sources: Source) -> Self:
        """Return a copy of the dataset that excludes ``sources``. Their files are not scanned."""
        return replace(
            self,
            absent=self.absent.union(sources),
            stored_fact=None,
            stored_providers=None,
        )

    def raw(self, *sources: Source, labelled: bool = False) -> DataFrame:
        """Union the raw rows of sources with the same file type. If ``labelled``, add each source's ``file_year``."""
        available_sources = [source for source in sources if source not in self.absent]
        if not available_sources:
            return self.tables.rows(sources, labelled).filter("false")
        raw_df = self.tables.rows(available_sources, labelled)
        if self.start_days and sources[0] in CLAIM_SOURCES:
            start_date, end_date = map(as_yyyymmdd, self.start_days)
            return raw_df.filter(
                f"clm_from_dt >= {start_date} AND clm_from_dt <= {end_date}"
            )
        return raw_df

    def staged(
        self,
        *sources: Source,
        only: Collection[str] = (),
        raw_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Stage sources with the same file type. ``only`` limits the staged columns; ``raw_columns`` pass through."""
        labelled = not only or any(
            name in only for name in staging.SNAPSHOT_METADATA_COLUMNS
        )
        return staging.stage_source(
            self.raw(*sources, labelled=labelled), sources[0], only, raw_columns
        )

    @cached_property
    def codes(self) -> DataFrame:
        return self.tables.codes()

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.staged(*BENEFICIARY_SOURCES)

    @cached_property
    def beneficiaries(self) -> DataFrame:
        return staging.latest_snapshots(self.snapshots)

    @cached_property
    def inpatient(self) -> DataFrame:
        return self.staged(INPATIENT)

    @cached_property
    def carrier(self) -> DataFrame:
        return self.staged(*CARRIER_SOURCES)

    @cached_property
    def carrier_lines(self) -> DataFrame:
        return staging.carrier_lines(self.raw(*CARRIER_SOURCES, labelled=True))

    @cached_property
    def diagnoses(self) -> DataFrame:
        source_groups = ((INPATIENT,), CARRIER_SOURCES)
        return union_all(
            staging.explode_claim_diagnoses(self.raw(*sources), sources[0])
            for sources in source_groups
        )

    @cached_property
    def provider_roles(self) -> DataFrame:
        return marts.provider_roles(*self._mart_inputs())

    @cached_property
    def fact(self) -> DataFrame:
        return (
            self.stored_fact(*self._period.start_days)
            if self.stored_fact
            else self.computed_fact
        )

    @cached_property
    def computed_fact(self) -> DataFrame:
        """The fact table computed from the current raw tables, ignoring any stored version."""
        patients = broadcast_if_medium_sized(
            self.beneficiaries, no_larger_than=self.snapshots
        )
        return marts.build_claims_fact(
            *self._period._mart_inputs(), patients, self.codes
        )

    @cached_property
    def enrolment_years(self) -> DataFrame:
        return members.enrolment_years(
            self.staged(*BENEFICIARY_SOURCES, raw_columns=members.ENROLMENT_COLUMNS)
        )

    @cached_property
    def member_years(self) -> DataFrame:
        return members.member_years(self.enrolment_years, self.fact)

    @property
    def _period(self) -> Self:
        return self.starting_between(marts.PERIOD_START, marts.PERIOD_END)

    def _mart_inputs(self) -> tuple[DataFrame, DataFrame]:
        return self.staged(INPATIENT, only=marts.INPUT_COLUMNS), self.staged(
            *CARRIER_SOURCES, only=marts.INPUT_COLUMNS
        )


# Report input: a folder of Parquet tables or any dataset, such as one backed by a lake.
Claims = str | ClaimsDataset


def resolve_dataset(spark: SparkSession, claims: Claims) -> ClaimsDataset:
    return (
        claims
        if isinstance(claims, ClaimsDataset)
        else ClaimsDataset.from_parquet(spark, claims)
    )

"""Test the delivery audits against a plain Python reference that opens every archive."""

import re

from claimlake.queries import deliveries, streams
from claimlake.sources.manifest import SOURCES
from tests import brute_force
from tests.compare import assert_same_rows


def test_manifest_status(spark, tables):
    attempts = brute_force.simulate_landing(tables)
    expected = []
    for sample in {attempt.sample for attempt in attempts}:
        sample_attempts = [attempt for attempt in attempts if attempt.sample == sample]
        landed_by_source = {
            file.source: (file.archive_id, len(file.records[1:]))
            for file in sample_attempts
            if file.outcome == "landed"
        }
        for source in SOURCES:
            attempt_count = sum(attempt.source == source for attempt in sample_attempts)
            file_info = landed_by_source.get(source, (None, None))
            expected.append(
                (
                    sample,
                    source.file_type,
                    source.file_year,
                    attempt_count,
                    *file_info,
                    len(landed_by_source) == 6,
                )
            )
    assert_same_rows(deliveries.source_manifest_status(spark, tables), expected)


def test_sample_readiness(spark, tables):
    attempts = brute_force.simulate_landing(tables)
    expected = []
    for sample in {attempt.sample for attempt in attempts}:
        sample_attempts = [attempt for attempt in attempts if attempt.sample == sample]
        landed_ids = [
            attempt.archive_id
            for attempt in sample_attempts
            if attempt.outcome == "landed"
        ]
        rejected_count = sum(attempt.content is None for attempt in sample_attempts)
        is_ready = len(landed_ids) == 6
        expected.append(
            (
                sample,
                len(sample_attempts),
                rejected_count,
                len(landed_ids),
                is_ready,
                landed_ids[-1] if is_ready else None,
            )
        )
    assert_same_rows(streams.stream_archive_landing(spark, tables), expected)


def test_schema_inference(spark, tables):
    expected = []
    for file in brute_force.get_landed_files(tables):
        for position, (name, *fields) in enumerate(zip(*file.records), start=1):
            values, data_type = list(filter(None, fields)), "string"
            if values and all(
                re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value) for value in values
            ):
                data_type = (
                    "bigint"
                    if all(re.fullmatch(r"-?[0-9]{1,18}", value) for value in values)
                    else "double"
                )
            loses_leading_zeros = data_type != "string" and any(
                re.match("0[0-9]", value) for value in values
            )
            expected.append(
                (
                    file.archive_id,
                    position,
                    name,
                    data_type,
                    len(values),
                    loses_leading_zeros,
                )
            )
    assert_same_rows(deliveries.bronze_schema_autodetect(spark, tables), expected)


def test_schema_drift(spark, tables):
    expected = []
    for file in brute_force.get_landed_files(tables):
        actual_columns, declared_columns = [
            name.lower() for header in file.records[:1] for name in header
        ], list(file.source.columns)
        missing = ",".join(
            name for name in declared_columns if name not in actual_columns
        )
        extra = ",".join(
            name for name in actual_columns if name not in declared_columns
        )
        positions = [
            declared_columns.index(name)
            for name in actual_columns
            if name in declared_columns
        ]
        is_reordered = positions != sorted(positions)
        expected.append(
            (
                file.archive_id,
                file.path,
                len(actual_columns),
                missing or None,
                extra or None,
                is_reordered,
            )
        )
    assert_same_rows(deliveries.source_schema_drift(spark, tables), expected)


def test_changed_refetches(spark, tables):
    skipped_attempts = [
        attempt
        for attempt in brute_force.simulate_landing(tables)
        if attempt.outcome == "skipped"
    ]
    expected = []
    for file in brute_force.get_landed_files(tables):
        refetches = (
            refetch for refetch in skipped_attempts if refetch.path == file.path
        )
        if changed_ids := [
            refetch.archive_id
            for refetch in refetches
            if refetch.content != file.content
        ]:
            key = (file.sample, file.source.file_type, file.source.file_year)
            expected.append((*key, file.archive_id, len(changed_ids), changed_ids[-1]))
    assert_same_rows(deliveries.source_changed_refetches(spark, tables), expected)

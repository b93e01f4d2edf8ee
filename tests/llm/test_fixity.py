import gzip
import hashlib
from itertools import accumulate
from pathlib import Path

import pytest

from claimlake.llm import warc
from claimlake.llm.fixity import audit_replicas, build_trees, find_mismatched_nodes
from claimlake.llm.warc import hash_records, list_archives
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text


def records(count: int, compressed: bool = False) -> list[bytes]:
    """Generate synthetic WARC records. One body is empty, one is very long, and one contains a WARC version line."""
    bodies = [generate_text(i, 40).encode() for i in range(count)]
    bodies[1:4] = [
        b"",
        generate_text(2, 20_000).encode(),
        b"a file starts with\r\nWARC/1.1\r\n or \x1f\x8b\x08",
    ]
    header = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:%d>\r\nContent-Length: %d\r\n\r\n"
    uncompressed = [
        header % (i, len(body)) + body + b"\r\n\r\n" for i, body in enumerate(bodies)
    ]
    return (
        [gzip.compress(record, mtime=0) for record in uncompressed]
        if compressed
        else uncompressed
    )


def corrupt_records(
    intact_records: list[bytes], index: int, at: int = -12
) -> list[bytes]:
    """Return a copy of the records with one bit flipped in byte ``at`` of record ``index``."""
    record = bytearray(intact_records[index])
    record[at] ^= 1
    return [*intact_records[:index], bytes(record), *intact_records[index + 1 :]]


def make_archives_df(spark, base_dir: Path, **replicas: dict[str, list[bytes]]):
    roots = {name: base_dir / "odd +% name" / name for name in replicas}
    for name, files in replicas.items():
        roots[name].mkdir(parents=True)
        for file, content in files.items():
            (roots[name] / file).parent.mkdir(exist_ok=True)
            (roots[name] / file).write_bytes(b"".join(content))
    return list_archives(spark, {name: str(root) for name, root in roots.items()})


@pytest.mark.parametrize(
    ("split_bytes", "read_bytes"), [(1 << 26, 1 << 22), (1000, 333)]
)
def test_hashes_each_record_once_regardless_of_split_size(
    spark, tmp_path, monkeypatch, split_bytes, read_bytes
):
    monkeypatch.setattr(warc, "_READ_BYTES", read_bytes)
    files = {"a.warc": records(30), "deep/b c.warc.gz": records(30, True)}
    archives_df = make_archives_df(spark, tmp_path, only={**files, "notes.txt": [b"x"]})
    expected = [
        (
            "only",
            file,
            end - len(record),
            len(record),
            f"<urn:test:{i}>",
            hashlib.sha256(record).digest(),
        )
        for file, content in files.items()
        for i, (record, end) in enumerate(zip(content, accumulate(map(len, content))))
    ]
    assert_same_rows(hash_records(archives_df, split_bytes), expected)


@pytest.mark.parametrize("suffix", ["warc", "warc.gz"])
def test_flags_minority_replica_for_each_fault_type(spark, tmp_path, suffix):
    extended_records = records(13, suffix.endswith("gz"))
    intact_records = extended_records[:12]
    intact_files = {
        f"{name}.{suffix}": intact_records
        for name in ("sound", "flip", "header", "cut", "gap", "extra", "lost")
    }
    first = intact_files | {
        f"flip.{suffix}": corrupt_records(intact_records, 2),
        f"cut.{suffix}": [*intact_records[:10], intact_records[10][:-9]],
    }
    second = intact_files | {
        f"gap.{suffix}": intact_records[:9] + intact_records[10:],
        f"extra.{suffix}": extended_records,
    }
    third = intact_files | {
        f"header.{suffix}": corrupt_records(intact_records, 6, at=0),
        f"lost.{suffix}": [],
    }
    archives_df = make_archives_df(
        spark, tmp_path, first=first, second=second, third=third
    )
    audit = audit_replicas(
        archives_df, ["first", "second", "third"], leaf_bytes=2048, fan_out=8
    )

    expected = [
        ("flip", "first", "altered", 2),
        ("cut", "first", "altered", 10),
        ("cut", "first", "missing", 11),
        ("gap", "second", "missing", 9),
        ("gap", "second", "moved", 10),
        ("gap", "second", "moved", 11),
        ("extra", "second", "unexpected", 12),
        ("header", "third", "altered", 5),
        ("header", "third", "missing", 6),
        *(("lost", "third", "missing", i) for i in range(12)),
    ]
    offsets = [0, *accumulate(map(len, extended_records))]
    assert_same_rows(
        audit.findings.select("file", "replica", "fault", "offset", "record_id"),
        [
            (f"{file}.{suffix}", replica, fault, offsets[i], f"<urn:test:{i}>")
            for file, replica, fault, i in expected
        ],
    )
    assert {row.file for row in audit.roots.collect() if row.agree} == {
        f"sound.{suffix}"
    }


def test_bit_flip_causes_one_mismatched_node_per_tree_level(spark, tmp_path):
    intact_records = records(200)
    archives_df = make_archives_df(
        spark,
        tmp_path,
        a={"x.warc": intact_records},
        b={"x.warc": corrupt_records(intact_records, 150)},
    )
    trees = build_trees(hash_records(archives_df), leaf_bytes=1024, fan_out=8)
    leaf_index = sum(map(len, intact_records[:150])) // 1024
    assert [level.collect() for level in find_mismatched_nodes(trees, 2)] == [
        [("x.warc", leaf_index // 8**height)] for height in range(4)
    ]


def test_root_hash_is_independent_of_other_files(spark, tmp_path):
    archives_df = make_archives_df(
        spark, tmp_path, a={"small.warc": records(4)[:2], "large.warc": records(9)}
    )
    file_filter = "file = 'small.warc'"
    single_root_df, all_roots_df = (
        build_trees(hash_records(df)).levels[-1]
        for df in (archives_df.filter(file_filter), archives_df)
    )
    assert_same_rows(single_root_df, all_roots_df.filter(file_filter))


def test_audit_breaks_ties_by_replica_order_and_tolerates_malformed_listings(
    spark, tmp_path
):
    intact_records = records(5)
    listing_df = make_archives_df(
        spark,
        tmp_path,
        a={"x.warc": intact_records},
        b={"x.warc": corrupt_records(intact_records, 4)},
        c={"y.warc": intact_records},
    )
    incomplete_rows = [("a", None, None, None), (None, "x.warc", "file:/none", 5)]
    incomplete_df = spark.createDataFrame(
        incomplete_rows, listing_df.schema.toNullable()
    )
    archives_df = (
        listing_df.union(listing_df)
        .union(incomplete_df)
        .selectExpr("*", "1 AS node", "2 AS offset", "3 AS start")
    )
    findings_df = audit_replicas(archives_df, ["b", "a"]).findings
    assert findings_df.select("replica", "fault", "record_id").collect() == [
        ("a", "altered", "<urn:test:4>")
    ]


def test_empty_replicas_return_no_rows(spark, tmp_path):
    audit = audit_replicas(make_archives_df(spark, tmp_path, a={}, b={}), ["a", "b"])
    assert audit.findings.collect() == audit.roots.collect() == []

"""Single-machine reference implementations of the jobs that cannot be expressed in SQL."""

import csv
import io
import zipfile
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from pathlib import Path

from claimlake.sources.manifest import SOURCES, Source
from tests.builders import read_rows, write_tables


@dataclass
class FetchAttempt:
    archive_id: int
    sample: int
    source: Source | None
    outcome: str
    member_name: str | None = None
    content: bytes | None = None

    @property
    def path(self) -> str:
        return f"bronze/{self.source.file_type}/{self.source.file_type}_{self.source.file_year}/{self.sample}.csv"

    @property
    def records(self) -> list[list[str]]:
        """The parsed CSV rows, including the header."""
        return [
            record
            for record in csv.reader(io.StringIO(self.content.decode(), newline=""))
            if record
        ]


def simulate_landing(folder: str) -> list[FetchAttempt]:
    """Return every fetch attempt with its outcome, in chronological order."""
    sources = {(source.file_type, source.file_year): source for source in SOURCES}
    attempts, landed_paths = [], set()
    for row in sorted(
        read_rows(folder, "source_archives"),
        key=lambda row: (row["fetched_at"], row["archive_id"]),
    ):
        source = sources.get((row["file_type"], row["file_year"]))
        attempt = FetchAttempt(
            row["archive_id"], row["sample_no"], source, *_extract_csv(row, source)
        )
        if attempt.outcome == "landed":
            attempt.outcome = "skipped" if attempt.path in landed_paths else "landed"
            landed_paths.add(attempt.path)
        attempts.append(attempt)
    return attempts


def _extract_csv(row: dict, source: Source | None) -> tuple:
    if source is None:
        return ("unknown_source",)
    if row["http_status"] != 200:
        return ("fetch_failed",)
    try:
        archive = zipfile.ZipFile(io.BytesIO(row["zip_bytes"] or b""))
    except zipfile.BadZipFile:
        return ("bad_archive",)
    csv_names = [name for name in archive.namelist() if name.endswith(".csv")]
    return (
        ("landed", csv_names[0], archive.read(csv_names[0]))
        if csv_names
        else ("no_csv",)
    )


def get_landed_files(folder: str) -> list[FetchAttempt]:
    return [
        attempt for attempt in simulate_landing(folder) if attempt.outcome == "landed"
    ]


def write_combined_tables(folder: str, target: Path) -> str:
    """Combine the files of complete samples into raw tables and write them with the folder's diagnosis codes."""
    files = get_landed_files(folder)
    tables = defaultdict(list)
    file_counts = Counter(file.sample for file in files)
    for file in files:
        if file_counts[file.sample] == len(SOURCES):
            header, *records = file.records
            for record in records:
                fields = dict(zip(map(str.lower, header), record))
                row = {
                    name: _cast_value(fields.get(name), dtype)
                    for name, dtype in file.source.columns.items()
                }
                tables[file.source.table].append(row)
    return write_tables(target, icd9_codes=read_rows(folder, "icd9_codes"), **tables)


def _cast_value(text: str | None, dtype: str) -> object:
    try:
        return {"string": str, "double": float}.get(dtype, int)(text) if text else None
    except ValueError:
        return None


def components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    component_by_node: dict[int, set[int]] = {}
    for a, b in edges:
        smaller, larger = sorted(
            (
                component_by_node.setdefault(a, {a}),
                component_by_node.setdefault(b, {b}),
            ),
            key=len,
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in component_by_node.items()}


def modularity(
    weights: Mapping[tuple[int, int], int], community: Mapping[int, int]
) -> float:
    total_weight = sum(weights.values())
    internal_weight = 0
    volumes = Counter()
    for (a, b), weight in weights.items():
        internal_weight += weight * (community[a] == community[b])
        volumes[community[a]] += weight
        volumes[community[b]] += weight
    return (
        internal_weight / total_weight
        - sum((volume / (2 * total_weight)) ** 2 for volume in volumes.values())
        if total_weight
        else 0.0
    )


def pagerank(
    nodes: set[int], weights: Mapping[tuple[int, int], int], iterations: int = 20
) -> list[tuple]:
    """Return (node, incoming weight, outgoing weight, PageRank score) for each node."""
    incoming, outgoing = Counter(), Counter()
    for (source, target), weight in weights.items():
        outgoing[source] += weight
        incoming[target] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not outgoing[node])
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / outgoing[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    return [(node, incoming[node], outgoing[node], scores[node]) for node in nodes]

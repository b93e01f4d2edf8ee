"""Test archive fetching with fake URLs and responses, without network access."""

import io
from http.client import IncompleteRead
from urllib.error import HTTPError, URLError

import pytest

from claimlake.plans import elt
from claimlake.sources import file_tasks
from claimlake.sources.fetching import read_source_urls
from claimlake.sources.landing import receipts_table
from claimlake.sources.manifest import INPATIENT
from claimlake.sources.tables import ARCHIVES, read_table
from tests.builders import local_path, make_zip
from tests.compare import assert_same_rows

HEADER = "sample_no,file_type,file_year,source_url\n"


def test_fetches_only_missing_files_and_retries_failures_once(spark, lake, tmp_path):
    urls_file = tmp_path / "addresses.csv"
    source = str(tmp_path / "source")
    urls_file.write_text(
        HEADER
        + "".join(
            f"{n},inpatient,2008_2010,file:{tmp_path}/{n}.zip\n" for n in (1, 1, 2)
        )
    )
    (tmp_path / "1.zip").write_bytes(make_zip({"a.csv": "first\n"}))
    elt.run_landing(source, lake, str(urls_file))

    (tmp_path / "2.zip").write_bytes(make_zip({"a.csv": "second\n"}))
    elt.run_landing(source, lake, str(urls_file))

    attempts_df = read_table(spark, source, ARCHIVES).join(
        receipts_table(lake).read(), ["archive_id", "sample_no"]
    )
    assert_same_rows(
        attempts_df.select("archive_id", "sample_no", "http_status", "outcome"),
        [
            (1, 1, 200, "landed"),
            (2, 2, 404, "fetch_failed"),
            (3, 2, 404, "fetch_failed"),
            (4, 2, 200, "landed"),
        ],
    )
    assert (
        local_path(lake.root) / INPATIENT.folder / "2.csv"
    ).read_text() == "second\n"


def test_rejects_source_url_row_with_empty_field(spark, tmp_path):
    (tmp_path / "addresses.csv").write_text(
        HEADER + "1,inpatient,,https://deliveries.example/1.zip\n"
    )
    with pytest.raises(ValueError, match="empty field"):
        read_source_urls(spark, str(tmp_path / "addresses.csv"))


class FakeResponse(io.BytesIO):
    status = 200


@pytest.mark.parametrize(
    ("answer", "expected"),
    [
        (b"body", (200, b"body")),
        (HTTPError("", 503, "Busy", {}, None), (503, None)),
        (URLError("No such host"), (file_tasks.NO_RESPONSE, None)),
        (IncompleteRead(b"bo"), (file_tasks.NO_RESPONSE, None)),
    ],
)
def test_fetch_maps_responses_and_errors_to_status_codes(monkeypatch, answer, expected):
    def fake_urlopen(request, timeout):
        if isinstance(answer, Exception):
            raise answer
        return FakeResponse(answer)

    monkeypatch.setattr(file_tasks, "urlopen", fake_urlopen)
    assert file_tasks.fetch("https://deliveries.example/1.zip") == expected

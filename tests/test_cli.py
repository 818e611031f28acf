"""End-to-end CLI tests. A local directory acts as the server; its content and the contact address are synthetic."""

import io
import json
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from quartermill import cli
from quartermill.plans.layers import gold
from quartermill.sources import web
from tests.compare import assert_rows_equal
from tests.feeds import contents, make_data_file, page, put


def test_fetch_and_refresh_single_area_source(spark, warehouse, folder, tmp_path):
    server_dir = tmp_path / "server"
    server_dir.mkdir()
    # A file's URL is the listing URL plus the file name, so the listing's name is a prefix of the data file names.
    records = [
        {"country": {"id": "ZZ"}, "date": str(year), "value": year - 2000}
        for year in (2013, 2015)
    ]
    put(
        server_dir,
        {
            "files-": page("", "pr.data.0 a", "pr.same", "pr.dead")["html"],
            "files-pr.data.0 a": make_data_file("\xc5\t2013\tQ01\t1.5"),
            "files-pr.same": "new",
            "api": json.dumps([{}, records]),
        },
    )
    put(folder, {"pr.same": "old"})
    source_args = [
        "--directory",
        f"{server_dir.as_uri()}/files-",
        "--document",
        "population.json",
        f"{server_dir.as_uri()}/api",
    ]
    report_path = str(tmp_path / "report")
    cli.main(
        [
            "fetch",
            "--landing",
            str(folder),
            "--user-agent",
            "tests@made-up.example",
            *source_args,
            "--output",
            report_path,
        ]
    )
    outcomes_df = spark.read.parquet(report_path).select("name", "outcome")
    assert_rows_equal(
        outcomes_df,
        [
            ("pr.data.0 a", "added"),
            ("pr.same", "skipped"),
            ("population.json", "added"),
        ],
    )
    assert contents(folder)["pr.same"] == b"old"

    table_args = ["--tables", warehouse.root, "--schema", warehouse.schema]
    cli.main(
        [
            "refresh",
            "--landing",
            str(folder),
            *table_args,
            "--series-id",
            "\xc5",
            "--any-area",
        ]
    )
    assert_rows_equal(warehouse.read(gold.SERIES_POPULATION), [(2013, 1.5, 13)])
    assert_rows_equal(warehouse.read(gold.RANGE_STATS), [(14.0, 2**0.5)])


def test_runs_query_by_name(spark, data_dir, capsys):
    cli.main(["query", "agg_file_totals", "--data", data_dir])
    assert "total_mb" in capsys.readouterr().out


@pytest.mark.parametrize(
    "replies, status, pauses",
    [
        ([None, 429, 200], 200, [1, 2]),
        ([404, 200], 404, []),
        ([503, 500, None, 200], None, [1, 2]),
    ],
)
def test_retries_only_transient_errors(monkeypatch, replies, status, pauses):
    pending_replies, sleep_calls = iter(replies), []

    def fake_urlopen(request, timeout):
        assert request.get_header("User-agent") == "tests"
        code = next(pending_replies)
        if code != 200:
            raise (
                HTTPError(request.full_url, code, "", {}, None)
                if code
                else URLError("no answer")
            )
        return addinfourl(io.BytesIO(b"body"), {}, request.full_url, code)

    monkeypatch.setattr(web, "urlopen", fake_urlopen)
    monkeypatch.setattr(web, "sleep", sleep_calls.append)
    response = web.HttpClient("tests").request("https://made-up.example/")
    assert (response.get("status"), response.get("content"), sleep_calls) == (
        status,
        b"body" if status == 200 else None,
        pauses,
    )

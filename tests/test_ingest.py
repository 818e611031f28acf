"""Test ingestion and mirroring. All file names, pages and response bodies, including malformed ones, are synthetic."""

import json

import pytest

from quartermill.plans.ingest import files, inventory, mirror
from quartermill.plans.ingest.responses import sync_documents
from quartermill.plans.ingest.run import FAILURE_LOG, IncompleteIngestionError, ingest
from quartermill.sources.scratch import create_small_dataframe
from tests.compare import assert_rows_equal, rows_of
from tests.feeds import contents, document, failing, page, put, response, table


def make_remote_files_df(spark, **file_specs):
    rows = [
        {"name": f"pr.{name}", "size": size, "content": content}
        for name, (size, content) in file_specs.items()
    ]
    return table(spark, "remote_files", rows)


def make_listing_pages_df(spark, *names):
    return table(
        spark,
        "listing_pages",
        [page("https://made-up.example/", *(f"pr.{name}" for name in names))],
    )


def test_file_names_round_trip_without_path_traversal(spark, landing, folder):
    payloads = {
        "plain": b"\x00\xff",
        "_a": b"",
        ".b": b"b",
        "../up": b"u",
        "a b+%2F:?[*]": b"c",
        "ö.gz": b"not gzip",
    }
    write_results_df = landing.write(
        create_small_dataframe(spark, payloads.items(), "name string, content binary")
    )
    assert_rows_equal(
        write_results_df,
        [(name, len(content), None) for name, content in payloads.items()],
    )
    assert_rows_equal(
        landing.manifest(), [(name, len(content)) for name, content in payloads.items()]
    )
    assert_rows_equal(landing.read(write_results_df), payloads.items())
    assert list(folder.parent.iterdir()) == [folder] and len(contents(folder)) == len(
        payloads
    )


def test_sync_detects_changes_by_size_and_is_idempotent(spark, landing, folder):
    put(
        folder,
        {
            f"pr.{name}": "old"
            for name in ("same", "grown", "unsized", "zero", "broken", "unlisted")
        },
    )
    (folder / "pr.blocked").mkdir()
    remote_df = make_remote_files_df(
        spark,
        same=(3, b"new"),
        grown=(4, b"new\xe5"),
        unsized=(None, b"new"),
        zero=(0, b"new"),
        broken=(9, None),
        fresh=(0, b""),
        unlisted=(1, b"x"),
        blocked=(1, b"x"),
    )
    pages_df = make_listing_pages_df(
        spark,
        "same",
        "grown",
        "grown",
        "unsized",
        "zero",
        "broken",
        "fresh",
        "dead",
        "blocked",
    )
    report_df = files.sync_files(landing, pages_df, remote_df)
    sizes = {"grown": 4, "unsized": 3, "zero": 3, "fresh": 0}
    downloaded = [(f"pr.{name}", "downloaded", size) for name, size in sizes.items()]
    failed = [
        ("pr.broken", "failed", 3),
        ("pr.dead", "failed", None),
        ("pr.blocked", "failed", None),
    ]
    assert_rows_equal(report_df, [("pr.same", "skipped", 3), *downloaded, *failed])
    expected = dict.fromkeys(["pr.same", "pr.broken", "pr.unlisted"], b"old")
    expected |= {
        "pr.grown": b"new\xe5",
        "pr.unsized": b"new",
        "pr.zero": b"new",
        "pr.fresh": b"",
    }
    assert contents(folder) == expected

    assert files.count_by_status(files.sync_files(landing, pages_df, remote_df)) == {
        "downloaded": 2,
        "skipped": 3,
        "failed": 3,
    }
    assert contents(folder) == expected
    assert files.count_by_status(report_df) == {
        "downloaded": 4,
        "skipped": 1,
        "failed": 3,
    }


def test_sync_writes_only_changed_documents(spark, landing, folder):
    body = document(("2013", 1.5), note="ö")
    reformatted = json.dumps(json.loads(body), indent=2, ensure_ascii=False).replace(
        "1.5", "1.50"
    )
    put(
        folder,
        {
            "same.json": reformatted,
            "changed.json": document(),
            "cut.json": body[:-3],
            "failing.json": "kept",
        },
    )
    names = ["same", "changed", "cut", "new", "failing"]
    responses = [response(n, body, name=f"{name}.json") for n, name in enumerate(names)]
    responses.append(response(-1, body, "2025-02-01", name="failing.json", status=503))
    responses = table(spark, "api_responses", responses)

    downloaded = [
        (f"{name}.json", n, "downloaded", 1)
        for n, name in enumerate(["changed", "cut", "new"], start=1)
    ]
    not_downloaded = [
        ("same.json", 0, "skipped", 1),
        ("failing.json", -1, "failed", None),
    ]
    assert_rows_equal(sync_documents(landing, responses), downloaded + not_downloaded)
    landed = contents(folder)
    assert (landed["same.json"].decode(), landed["failing.json"]) == (
        reformatted,
        b"kept",
    )
    assert landed["changed.json"] == landed["cut.json"] and json.loads(
        landed["new.json"]
    ) == json.loads(body)
    assert files.count_by_status(sync_documents(landing, responses))["downloaded"] == 0


def test_source_failure_does_not_block_other_source(spark, tmp_path):
    folder = tmp_path / "not" / "yet"
    pages_df = make_listing_pages_df(spark, "a")
    remote_df = make_remote_files_df(spark, a=(1, b"a"))
    responses_df = table(spark, "api_responses", [response(1, document())])
    with pytest.raises(IncompleteIngestionError, match="file server") as exc_info:
        ingest(
            spark,
            str(folder),
            failing(pages_df, "url IS NOT NULL"),
            remote_df,
            responses_df,
        )
    assert_rows_equal(
        exc_info.value.outcomes, [("population.json", "Population", "added")]
    )
    outcomes_df = ingest(spark, str(folder), pages_df, remote_df, responses_df)
    assert_rows_equal(
        outcomes_df,
        [("population.json", "Population", "skipped"), ("pr.a", "BLS", "added")],
    )


def test_mirror_stores_only_changes_and_recovers_from_failed_upsert(
    spark, warehouse, monkeypatch
):
    def read_mirror():
        return dict(rows_of(spark.table(warehouse.name_of(mirror.MIRROR))))

    mirror.apply_changes(
        warehouse, make_remote_files_df(spark, a=(1, b"a"), b=(1, b"b"), c=(1, b"c"))
    )
    changes_df = make_remote_files_df(
        spark, a=(1, b"a"), b=(1, b"B"), c=(1, None), d=(9, b""), e=(1, None)
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse, "upsert", lambda *_: 1 / 0)
        mirror.apply_changes(
            warehouse, make_remote_files_df(spark, b=(1, b"lost"), z=(1, b"lost"))
        )
    assert read_mirror() == {"pr.a": b"a", "pr.b": b"b", "pr.c": b"c"}

    actions_df = mirror.apply_changes(warehouse, changes_df).select("name", "action")
    assert_rows_equal(
        actions_df,
        [("pr.a", "kept"), ("pr.b", "replaced"), ("pr.c", "kept"), ("pr.d", "added")],
    )
    assert_rows_equal(
        mirror.apply_changes(warehouse, changes_df).select("action").distinct(),
        [("kept",)],
    )
    assert read_mirror() == {"pr.a": b"a", "pr.b": b"B", "pr.c": b"c", "pr.d": b""}
    assert warehouse.read(mirror.CONTENTS).count() == 5


def test_inventory_is_in_code_point_order(strained):
    names = ["b", "B", "_a", ".z", "ö", "a 1", "a", "😀", "～"]
    inventory_df = inventory.build_inventory(
        create_small_dataframe(
            strained, [(name, 0) for name in names], "name string, size long"
        )
    )
    assert rows_of(inventory_df.select("file_no", "name")) == list(
        enumerate(sorted(names), start=1)
    )


def test_every_failure_is_logged_with_its_reason(spark, warehouse, folder):
    put(folder, {"pr.broken": "", "pr.same": "x", "silent.json": "[]"})
    for name in ("pr.blocked", "blocked.json"):
        (folder / name).mkdir()
    failed_page_df = table(
        spark, "listing_pages", [{**page("https://down.example/"), "html": None}]
    )
    pages_df = make_listing_pages_df(
        spark, "broken", "same", "dead", "blocked", "fine"
    ).union(failed_page_df)
    remote_df = make_remote_files_df(
        spark, broken=(None, None), same=(1, None), blocked=(1, b"x"), fine=(1, b"x")
    )
    cases = [
        ("silent", None, None),
        ("refused", 503, "[]"),
        ("cut", 200, "["),
        ("blocked", 200, "[]"),
    ]
    responses = [
        response(n, body, name=f"{name}.json", status=code)
        for n, (name, code, body) in enumerate(cases)
    ]
    ingest(
        spark,
        str(folder),
        pages_df,
        remote_df,
        table(spark, "api_responses", responses),
        log_to=warehouse,
    )

    failures_df = warehouse.read(FAILURE_LOG)
    assert_rows_equal(
        failures_df.select("kind", "name", "reason", "http_status", "old_copy_kept"),
        [
            ("page", "https://down.example/", "no_listing", None, False),
            ("file", "pr.broken", "download_failed", None, True),
            ("file", "pr.dead", "dead_link", None, False),
            ("file", "pr.blocked", "write_failed", None, False),
            ("document", "silent.json", "no_answer", None, True),
            ("document", "refused.json", "http_error", 503, False),
            ("document", "cut.json", "not_json", 200, False),
            ("document", "blocked.json", "write_failed", 200, False),
        ],
    )
    assert (
        failures_df.where(
            "reason = 'write_failed' AND detail LIKE '%directory%'"
        ).count()
        == 2
    )


def test_withdrawn_files_are_unconfirmed_when_listing_page_is_missing(spark):
    names = ["pr.data.listed", "pr.data.gone", "pr.data.hidden", "pr.notes"]
    manifest_df = create_small_dataframe(
        spark, [(name, 1) for name in names], "name string, size long"
    )
    pages_df = make_listing_pages_df(spark, "data.listed")
    remote_df = make_remote_files_df(spark, **{"data.hidden": (1, b"x")})
    failed_page_df = table(
        spark, "listing_pages", [{**page("https://down.example/"), "html": None}]
    )
    for listing_df, confirmed in (
        (pages_df, True),
        (pages_df.union(failed_page_df), False),
    ):
        expected = [
            ("pr.data.gone", 1, confirmed, False),
            ("pr.data.hidden", 1, confirmed, True),
        ]
        assert_rows_equal(
            files.withdrawn_files(listing_df, remote_df, manifest_df), expected
        )

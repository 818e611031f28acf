"""Edge-case input rows for every query. All rows, including the corrupt ones, are synthetic test data."""

from quartermill.functions.quarters import QUARTERS
from tests.feeds import (
    parse_timestamp,
    make_data_file,
    document,
    make_population_record,
    page,
    response,
    row,
)


def _make_series_rows() -> list[dict]:
    values = ["+3.4", ".5", "5.", "1.25e1", "-0.0", "NaN", "Infinity", "1e999"]
    values += ["nan", "1.5d", "0x10", "1\t", "1\n", "", None]
    years = [
        "+2013",
        "02013",
        "-5",
        "2147483647",
        "-2147483648",
        "2147483648",
        "2013.0",
        "٢٠١٣",
        "2013\n",
        " ",
        None,
    ]
    series_ids = ["", "  ", "a", "A", "A\xa0", None]
    duplicate_row = row("COPIED", 2020, "Q01", 1)
    flapping_rows = [
        row(
            "FLAPS",
            2020,
            "Q01",
            i % 3 // 2,
            f"2024-03-{1 + i // 4:02}",
            "2025-06-01",
            delivery=100 - i,
        )
        for i in range(40)
    ]
    return [
        *(row(f"V{i}", 2014, "Q01", value) for i, value in enumerate(values)),
        *(row("YEARS", year, period, 1) for year in years for period in QUARTERS),
        *(
            row(series_id, 2015, period, 2)
            for series_id in series_ids
            for period in (*QUARTERS, " ", None)
        ),
        *(
            row("TIED", y, period, 0.1 * (y % 2 + 1))
            for y in range(2012, 2020)
            for period in (*QUARTERS, "Q05")
        ),
        row(
            "ZERO",
            2020,
            "Q01",
            "0.0",
            "2023-02-01",
            delivery=2,
            footnote_codes=" P , ,Z,Z",
        ),
        row("ZERO", 2020, "Q01", "-0.0", "2024-02-01", delivery=3, footnote_codes="  "),
        row(
            "EARLY",
            2020,
            "Q05",
            1,
            "2024-03-10T02:30",
            "2024-03-10T01:59:59.500",
            delivery=4,
            file_name="early",
        ),
        row(
            "DST",
            2020,
            "Q01",
            1,
            "2024-03-09T02:30",
            "2024-03-10T02:30",
            delivery=5,
            file_name="pr.data.dst",
        ),
        *[duplicate_row] * 30,
        *flapping_rows,
    ]


def _make_files() -> dict[str, bytes]:
    ragged_file = make_data_file(
        "A\t2013\tQ01\t1", " \t ", "A\t2013\tQ02\t2\tP\textra", end="\r\n"
    )
    edge_case_header = "series_id\tyear\tperiod\tNote\tnote\ta.b c\tfile_name"
    return {
        "pr.data.blank-start": b"\n \t\r\n" + ragged_file,
        "pr.data.cased": make_data_file(
            "\xe5\t2013\tQ01\tx\ty\tz\tw", header=edge_case_header
        ),
        "pr.data.header-only": make_data_file(header="series_id\tnever_filled"),
        "pr.data.white": b" \n\n",
        "pr.data.a b+c%20:d?[x]": make_data_file("PRS900000002\t2013\tQ01\tNaN"),
        "population.empty.json": b"",
        "population.latin.json": b'[{}, [{"date": "\xe5", "value": 1}]]',
        "population.none.json": b"[0, []]",
        "population.mixed.json": b'[null, [{"date": 2013, "value": " 7 ", "country": "nowhere", "Value": true}]]',
        "_hidden": b"x",
    }


def make_rows_by_table() -> dict[str, list[dict]]:
    bodies = [
        '"[{}, []]"',
        "7",
        '[{}, "[]"]',
        "[{}, [1, null]]",
        "[{}, []] x",
        "[{}, []]",
    ]
    bodies.append('[[{"pages": 1, "total": 0}], []]')
    refetches = [
        (document(("2013", n // 3 % 2)), f"2025-06-{20 + n // 4}") for n in range(40)
    ]
    return {
        "series_rows": _make_series_rows(),
        "series_catalog": [
            {
                "series_id": series_id,
                "area_code": "EDGE",
                "measure_code": "51",
                "duration_code": "2",
                "seasonal": "U",
            }
            for series_id in ("YEARS", "TIED", "", "a", "ZERO")
        ],
        "population_rows": [
            *(
                make_population_record("EDGE", date, 5)
                for date in (
                    "2147483647",
                    "2147483646",
                    "-2147483648",
                    "2013Q1",
                    "",
                    None,
                )
            ),
            *(
                make_population_record("EDGE", str(year), value)
                for year, value in ((2012, 0), (2013, -4), (2014, 2**40), (2016, None))
            ),
            make_population_record("EDGE", " 2014 ", 3, "2024-01-01"),
            make_population_record(None, "2015", 9),
        ],
        "listing_pages": [
            page(
                "https://made-up.example/",
                "pr.data.cased",
                "pr.data.cased",
                "pr.nowhere",
                "pr.empty",
            )
        ],
        "remote_files": [
            {
                "name": "pr.data.cased",
                "size": None,
                "content": make_data_file("\xe5\t2013\tQ01\t1", "\xe5\t2013\tQ01\t2"),
            },
            {"name": "pr.empty", "size": 0, "content": b""},
        ],
        "landed_files": [
            {"name": n, "content": c, "landed_at": parse_timestamp("2025-02-01")}
            for n, c in _make_files().items()
        ],
        "api_responses": [
            *(
                response(n, body, name=f"population.odd.{n}.json", area_code=f"O{n}")
                for n, body in enumerate(bodies)
            ),
            *(
                response(200 - n, *args, status=500 if n % 7 > 4 else 200)
                for n, args in enumerate(refetches)
            ),
        ],
        "source_codes": [],
    }
